"""Removal of passages that repeat across a corpus, found by windows of three lines.

Long lines are first split at sentence ends, and sentences that are still long after a
fixed number of words, so that a passage in one or two lines has windows too. Each window
of three consecutive units is hashed. Of every window that occurs more than once, the first
occurrence stays; the units that any later occurrence covers are removed. Overlapping
windows cover longer passages. Only window hashes are compared across documents, with one
row per window and map task for windows that are very common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.store import keep

WINDOW_LINES = 3
# No unit has more words: two lines of over 50 words together are then three units at least.
UNIT_WORDS = 25

# White space and its complement as plain sets, which match several times faster than \s and \S.
_GAP = r"[ \t\n\x0B\f\r]"
_WORD = r"[^ \t\n\x0B\f\r]"
# The least bytes that a text of more words can have.
_LONG_BYTES = 2 * UNIT_WORDS + 1
_MANY_WORDS = rf"^{_GAP}*+(?:{_WORD}++{_GAP}++){{{UNIT_WORDS}}}{_WORD}"
# A sentence ends only after four words or more without a full stop, so that initials and abbreviations in a row are
# no sentences. Just these words decide, so a passage is split alike wherever it stands.
_NO_STOP = r"[^ \t\n\x0B\f\r.!?]"
_PLAIN = rf"(?:{_NO_STOP}++{_GAP}++)"
_SENTENCE = (rf"{_GAP}*+(?={_WORD})(?:{_PLAIN}{{0,3}}+{_NO_STOP}*+[.!?]{_WORD}*+{_GAP}*+)*+"
             rf"{_PLAIN}*+(?:{_WORD}++{_GAP}*+)?+")
_FULL_STOP = r"(?<=[。！？])(?=[^。！？])(?<=[^。！？]{8}[。！？])"
_UNIT = rf"{_GAP}*+(?:{_WORD}++{_GAP}*+){{1,{UNIT_WORDS}}}+"


def _units(text: Column) -> Column:
    """The lines of a text, long ones in parts: the number of the line, and the part with the spaces after it."""
    def has_full_stop(line: Column) -> Column:
        return line.contains("。") | line.contains("！") | line.contains("？")

    def cut(sentence: Column) -> Column:
        return F.when(F.octet_length(sentence) >= _LONG_BYTES, F.regexp_extract_all(
            sentence, F.lit(_UNIT), F.lit(0))).otherwise(F.array(sentence))

    def parts(line: Column) -> Column:
        stretches = F.when(has_full_stop(line), F.split(line, _FULL_STOP)).otherwise(F.array(line))
        sentences = F.flatten(F.transform(stretches, lambda x: F.regexp_extract_all(x, F.lit(_SENTENCE), F.lit(0))))
        long = ((F.octet_length(line) >= _LONG_BYTES) & line.rlike(_MANY_WORDS)) | (
            has_full_stop(line) & line.rlike("[。！？].*[。！？]"))
        return F.when(long, F.flatten(F.transform(sentences, cut))).otherwise(F.array(line))

    return F.flatten(F.transform(F.split(text, "\n"), lambda line, at: F.transform(
        parts(line), lambda x: F.struct(at.alias("line"), x.alias("text")))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _joined(units: Column) -> Column:
    """Units as text again, those of different lines on lines of their own."""
    return F.array_join(F.transform(units, lambda x, i: F.when(
        (i > 0) & (F.get(units, i - 1).line != x.line), F.concat(F.lit("\n"), x.text)).otherwise(x.text)), "")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, window_lines: int = WINDOW_LINES,
                          count_as: str | None = None) -> DataFrame:
    """The same rows and columns, with repeated passages of ``window_lines`` or more lines cut from ``text``.

    Lines end at line feeds and are compared without the spaces around them; blank lines are
    no part of a window, and go only when a removed window spans them. Each sentence of a line
    of over 25 words counts as a line, and so does every 25 words of a longer sentence; what
    stays of such a line stays on one line. The first occurrence
    is that of the smallest ``doc_id`` (none at all comes before any), then the highest up in
    the text; a passage that repeats within one text is cut there too. Texts of fewer lines,
    empty and null texts stay as they are. Rows that repeat an id and its text are treated
    alike: neither counts as the later one. ``count_as`` names a further column for the number
    of lines removed in whole or in part.
    """
    # The documents' own columns travel in one struct, so that their names can't clash with ours.
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                       F.xxhash64(F.col("text").cast("string")).alias("digest"))
    units = _units(F.col("doc.text").cast("string"))
    solid = F.filter(F.transform(units, lambda x, at: F.struct(at.alias("at"), F.trim(x.text).alias("line"))),
                     lambda x: x.line != "")
    hashed = rows.select("id", "digest", F.transform(solid, lambda x: F.struct(
        x.at.alias("at"), F.xxhash64(x.line).alias("hash"))).alias("lines")).where(F.size("lines") >= window_lines)
    windows = hashed.select("id", "digest", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("lines") - window_lines),
        lambda i: F.struct(
            F.get("lines", i).at.alias("first"), F.get("lines", i + window_lines - 1).at.alias("last"),
            F.xxhash64(*(F.get("lines", i + k).hash for k in range(window_lines))).alias("hash")),
    )).alias("window")).select("id", "digest", "window.*")
    windows = keep(spark, windows, "windows")

    here = F.struct("id", "digest", "first")
    # Stored, so that the join reads two plain shuffles and can split a very common window over tasks.
    repeated = keep(spark, windows.groupBy("hash").agg(
        F.min(here).alias("earliest"), F.count("*").alias("n")).where("n > 1"), "repeated")
    later = windows.join(repeated.select("hash", "earliest"), "hash").where(~here.eqNullSafe(F.col("earliest")))
    # At most one number per unit of the document is gathered.
    covered = keep(spark, later.select("id", "digest", F.explode(F.sequence("first", "last")).alias("at")).groupBy(
        "id", "digest").agg(F.collect_set("at").alias("covered")), "covered").select(
        F.col("id").alias("covered_id"), F.col("digest").alias("covered_digest"), "covered")

    # Covered units grow with the corpus, so they are never broadcast.
    joined = rows.join(covered.hint("merge"), F.col("id").eqNullSafe(F.col("covered_id")) & (
        F.col("digest") == F.col("covered_digest")), "left")
    cut = F.when(F.col("covered").isNotNull(), _with(units, lambda all_units: F.struct(
        _with(F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_units) - 1), F.col("covered")),
                          lambda i: F.get(all_units, i)), _joined).alias("text"),
        F.size(F.array_distinct(F.transform("covered", lambda i: F.get(all_units, i).line))).alias("lines"))))
    joined = joined.select("doc", cut.alias("cut"))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.col("cut.text"))
    out = [text.alias("text") if name == "text" else F.col("doc").getField(name).alias(name) for name in docs.columns]
    if count_as:
        out.append(F.coalesce("cut.lines", F.lit(0)).alias(count_as))
    return joined.select(*out)
