"""Lines that many documents repeat, such as menus and notices, kept in one document only.

Normalised lines are exploded as hashes, documents are counted per hash, and the
lines of frequent hashes go. What stays keeps its place in the text. Texts move
through Spark at most once; everything else moves as short hashes. All steps are
built-in column functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.common import drop_clashes
from revlake.session import stored

LEAST_DOCUMENTS = 5
LEAST_CHARS = 40

_SPACE = " \t\n\x0b\f\r"


def _key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    core = F.btrim(line, F.lit(_SPACE))
    # lower() is much faster than translate(), but also changes letters beyond ASCII.
    plain = F.octet_length(core) == F.char_length(core)
    return F.when(plain, F.lower(core)).otherwise(F.translate(core, ascii_uppercase, ascii_lowercase))


def _line_hashes(text: Column, least_chars: int) -> Column:
    """Two hashes of each line's key, together 96 bits; null for lines with shorter keys."""
    def hashes(key: Column) -> Column:
        return F.when(F.char_length(key) >= least_chars, F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("check")))

    return F.transform(F.transform(F.split(text, "\n", -1), _key), hashes)


def without_repeated_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``documents`` whose ``text`` lost the lines that at least ``least_documents`` rows hold.

    Such a line stays in the document with the largest ``doc_id`` among those
    that hold it, as often as it stands there. Lines are compared without white
    space at their ends and without regard to the case of A-Z; those with fewer
    than ``least_chars`` characters left always stay. ``n_lines`` (before) and
    ``n_dropped`` are added and replace columns of these names.

    A null or empty text is one empty line, and comes back empty. Each row
    counts as a document, repeated rows too. Rows without a ``doc_id`` give way
    to all others; a line that only they hold stays. An empty table gives an
    empty table.
    """
    text = F.coalesce("text", F.lit(""))
    # Ids may repeat or be missing, so a row is known by its id and its text together.
    row = F.xxhash64("doc_id", text)
    held = F.array_distinct(F.array_compact(_line_hashes(text, least_chars)))
    postings = stored(documents.select("doc_id", row.alias("row"), F.explode(held).alias("_l"))
                      .select("doc_id", "row", "_l.h", "_l.check"), "lines-held")
    frequent = stored(postings.groupBy("h", "check").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
                      .where((F.col("documents") >= least_documents) & F.col("keeper").isNotNull()).select("h", "check", "keeper"), "lines-frequent")
    gone = (postings.join(frequent, ["h", "check"]).where(F.coalesce(F.col("doc_id") < F.col("keeper"), F.lit(True)))
            .groupBy("row").agg(F.collect_set("h").alias("_gone")))
    lines = F.arrays_zip(F.split("text", "\n", -1).alias("line"), F.col("_hashes.h").alias("h"))
    kept = F.filter(lines, lambda x: x["h"].isNull() | ~F.array_contains("_gone", x["h"]))
    columns = [c for c in drop_clashes(documents, "n_lines", "n_dropped").columns]
    joined = (drop_clashes(documents, "n_lines", "n_dropped").withColumn("text", text).withColumn("_row", row)
              .join(gone.withColumnRenamed("row", "_row"), "_row", "left"))
    touched = F.col("_gone").isNotNull()
    joined = (joined.withColumn("_hashes", F.when(touched, _line_hashes(F.col("text"), least_chars)))
              .withColumn("_kept", F.when(touched, kept["line"])))
    n_lines = F.char_length("text") - F.char_length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    return joined.select(
        *[F.when(touched, F.array_join("_kept", "\n")).otherwise(F.col("text")).alias("text") if c.lower() == "text" else F.col(f"`{c}`") for c in columns],
        n_lines.cast("long").alias("n_lines"), F.when(touched, n_lines - F.size("_kept")).otherwise(0).cast("long").alias("n_dropped"))


LINE_DEDUP_SQL = """
WITH l AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                  generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place FROM documents),
k AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
f AS (SELECT key, max(doc_id) AS keeper FROM k WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
m AS (SELECT k.*, f.key IS NOT NULL AND doc_id < keeper AS gone FROM k LEFT JOIN f ON k.key = f.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""
