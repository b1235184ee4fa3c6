"""Quality rules for documents: counted limits and a hashed n-gram likelihood ratio.

Two multinomials over hashed words and word pairs are compared: one of trusted
documents, one of the whole raw corpus.  A document's score is the mean, over
its n-grams, of the log ratio of the two, so its length has no influence.
Documents under a fixed score, or outside the counted limits, are not kept.

Everything is built from DataFrame functions and runs inside the JVM.  The
counts take one pass over all documents and the scores a second; both shuffle
sums, and with very many trusted documents the texts of those alone.

Defined results: a null text counts as empty; a document without words has no
n-grams, a score of zero, and fails the limit on words.  Rows that repeat an id
with another text are documents of their own.  Without trusted documents every
score is zero.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numbrew.llm.hash_filter import HashFilter
from numbrew.llm.tables import stored, text_or_empty

#: Slots that n-grams are hashed to; a table of this many rows at most is broadcast.
N_SLOTS = 1 << 17
#: Ids of trusted documents that are sent to all workers at most (some 100 MB there); with more, documents are joined by a shuffle.
SENT_IDS = 4_000_000
#: Occurrences added to both sides of a ratio, so that rare n-grams say little.
PRIOR = 10.0
#: Documents with a lower mean log ratio are not kept.
LEAST_SCORE = -0.1

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SPACES = "' \\t\\n\\u000B\\u000C\\r'"
_SPACE_RUN = "'[\\\\x20\\\\x09-\\\\x0D]+'"


def _words(text: str) -> Column:
    """Hashes of the words of the column ``text``: runs of characters other than U+0020 and U+0009 to U+000D."""
    bare = f"trim(BOTH {_SPACES} FROM {text})"
    return F.expr(f"IF({bare} = '', array(), transform(split({bare}, {_SPACE_RUN}), w -> xxhash64(w)))")


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _repeated_words(windows: str) -> Column:
    """How many words lie in a 5-word window that occurs twice or more; ``windows`` holds their hashes in order."""
    in_order = f"sort_array(transform({windows}, (h, i) -> struct(h, i)))"
    alike = "(j > 0 AND s[j - 1].h = x.h) OR (j < size(s) - 1 AND s[j + 1].h = x.h)"
    # a one-element array binds the sorted windows to a name, so that they are sorted once
    repeated = f"transform(array({in_order}), s -> filter(transform(s, (x, j) -> IF({alike}, x.i, NULL)), p -> p IS NOT NULL))[0]"
    covered = f"""aggregate(sort_array({repeated}), struct(0L AS total, -5 AS last),
        (seen, at) -> struct(seen.total + least(5, at - seen.last) AS total, at AS last), seen -> seen.total)"""
    return F.expr(f"CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0L ELSE {covered} END")


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, hashes of the ``words`` of each text, and the counts that the rules use."""
    text = docs.select("doc_id", text_or_empty("text").alias("text"))
    # \\n-split lines that hold a word
    lines = F.expr("filter(split(text, '\\n'), line -> line RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')")
    parts = text.select("doc_id", "text", _words("text").alias("words"), lines.alias("lines"))
    window = "transform(slice(words, 1, size(words) - 4), (w, i) -> xxhash64(w, words[i + 1], words[i + 2], words[i + 3], words[i + 4]))"
    counted = parts.select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), " \t\n\v\f\r")).cast("long").alias("word_chars"),
        (F.octet_length("text") - F.octet_length(_without(F.col("text"), "#*$%&|<>"))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"IF(size(words) < 5, array(), {window})").alias("windows"),
    )
    return counted.withColumn("n_repeat_words", _repeated_words("windows")).drop("windows")


def _slots(rows: DataFrame, *keep: str) -> DataFrame:
    """A row with its ``slot`` for every word and every pair of neighbouring words in ``words``; a null slot if there are none."""
    pairs = "IF(size(words) < 2, array(), transform(slice(words, 1, size(words) - 1), (w, i) -> xxhash64(w, words[i + 1])))"
    grams = F.explode_outer(F.expr(f"concat(words, {pairs})"))
    return rows.select(*keep, grams.alias("gram")).select(*keep, F.pmod("gram", F.lit(N_SLOTS)).alias("slot"))


def slot_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``slot`` and ``ratio``: how much likelier an n-gram of the slot is in trusted documents, as a logarithm."""
    known = stored(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct(), "trusted-ids")
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    known = known.withColumn("trusted", F.lit(1))
    if known.count() <= SENT_IDS:
        marked = texts.join(F.broadcast(known), "doc_id", "left").select("trusted", "text")
    else:
        # Only documents that the filter lets through can be trusted; all others are counted where they are read.
        tested = HashFilter(known.select(F.col("doc_id").alias("key"))).test(texts, F.col("doc_id"), "possible")
        others = tested.where("NOT possible").select(F.lit(None).cast("int").alias("trusted"), "text")
        marked = tested.where("possible").join(known, "doc_id", "left").select("trusted", "text").unionByName(others)
    words = marked.select("trusted", _words("text").alias("words"))
    counts = _slots(words, "trusted").where("slot IS NOT NULL").groupBy("slot")
    counts = stored(counts.agg(F.count("*").alias("raw"), F.count("trusted").alias("target")), "ngram-counts")
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).first()
    share = (total.target or 0) / max(1, total.raw or 0)
    return counts.select("slot", F.log((F.col("target") + PRIOR) / (F.col("raw") * share + PRIOR)).alias("ratio"))


def judged(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """For every row of ``docs`` its counts, ``base_failed``, ``score`` and ``kept``.

    ``trusted`` names documents (``doc_id``) that are known to be good.
    """
    ratios = F.broadcast(slot_ratios(docs, trusted))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = text_counts(docs).withColumn("row", F.monotonically_increasing_id())
    scored = _slots(rows, "row", "doc_id", *counts).join(ratios, "slot", "left")
    total = scored.groupBy("row", "doc_id", *counts).agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return total.drop("row").withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
