"""Groups spelling variants: rare words one edit away from a word that is much more frequent.

Two words are near if one inserted, deleted or replaced character turns one into the other.  They are found by
asymmetric chunks.  The shorter word is cut into two chunks that do not overlap; one edit leaves one of them whole, so
the other word has it as a gram at the same place or one place further on.  Each word is therefore filed under its
chunks and under its grams at these places, and words meet where a chunk equals a gram.

A chunk that very many words share, such as a frequent ending, would still bring together pairs without end.  The part
of such words outside the chunk, where the edit must lie, is cut in two again, and so on, until few words share what is
left whole or it is all but one character.  So nothing is left out, and the pairs compared stay close to the pairs found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.llm.words import ascii_lower
from orrery.session import checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
FREQUENCY_RATIO = 10
CROWD = 200  # words filed under one chunk beyond which it is extended


def document_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, word) for every run of at least ``least_length`` letters, with A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", ascii_lower("word").alias("word"))


def word_counts(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for the words that are long and frequent enough; each task adds up its own before any shuffle."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _part(word: str, start: Column, end: Column) -> Column:
    return F.substring(word, start + 1, end - start)


def _filed(words: DataFrame) -> DataFrame:
    """Every word as the shorter one (``longer`` = -1) and as one with as many or one more letters (0 and 1).

    The edit lies between ``low`` and ``high``, counted in letters of the shorter word, which has ``size`` letters.
    """
    length = F.length("word")
    roles = F.array(*[F.struct(F.lit(longer).alias("longer"), (length - max(longer, 0)).alias("size"))
                      for longer in (-1, 0, 1)])
    return (words.select("word", "n", F.explode(roles).alias("_r"))
            .select("word", "n", "_r.longer", "_r.size", F.lit(0).alias("low"), F.col("_r.size").alias("high")))


def _halved(filed: DataFrame) -> DataFrame:
    """Both halves of the part where the edit may lie, each with all that is then left whole as its ``key``."""
    middle = F.expr("(low + high) div 2").cast("int")
    halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")),
                     F.struct(middle.alias("low"), F.col("high").alias("high")))
    cut = (filed.withColumn("_half", F.explode(halves))
           .select("word", "n", "longer", "size", "_half.low", "_half.high"))
    shift = F.greatest("longer", F.lit(0))
    return cut.withColumn("key", F.concat(_part("word", F.lit(0), F.col("low")), F.lit(" "),
                                          _part("word", F.col("high") + shift, F.col("size") + shift)))


PLACE = ["size", "low", "high", "key"]


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every pair of ``words`` (word, n) that differ by exactly one edit, both ways round."""
    checkpoint_dir(words.sparkSession)
    rest = _filed(words)
    found = None
    while True:
        filed = _halved(rest).checkpoint()
        crowded = (filed.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("_n"))
                   .where((F.col("_n") > CROWD) & (F.col("high") - F.col("low") > 1)).select(*PLACE).checkpoint())
        few = filed.join(crowded, PLACE, "left_anti")
        short = few.where("longer = -1").select(*PLACE, F.col("word").alias("_a"), F.col("n").alias("_an"))
        other = few.where("longer >= 0").select(*PLACE, "word", "n")
        pairs = (short.join(other, PLACE).where(F.levenshtein("_a", "word", 1) == 1)
                 .select(F.col("_a").alias("word"), F.col("_an").alias("n"), F.col("word").alias("near"),
                         F.col("n").alias("near_n")))
        found = pairs if found is None else found.unionByName(pairs)
        if crowded.isEmpty():
            break
        rest = filed.join(crowded, PLACE, "left_semi").drop("key")
    back = found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                        F.col("n").alias("near_n"))
    return found.unionByName(back).distinct()


def followed(forms: DataFrame) -> DataFrame:
    """(word, root) for every ``forms`` (word, form): the last word that forms lead to.

    Every round doubles the steps taken; forms lead to ever more frequent words, so a few rounds are enough.
    """
    checkpoint_dir(forms.sparkSession)
    state = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = state.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = state.join(on, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                     F.col("_next").isNotNull().alias("_moved")).checkpoint()
        state = step.select("word", "root")
        if step.where("_moved").isEmpty():
            return state


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for ``words`` (word, n), whose words are distinct.

    ``form`` is the most frequent near word, the first in code-point order among equals, if it is at least
    ``FREQUENCY_RATIO`` times as frequent as the word; otherwise null.  ``root`` is where forms lead in the end, the
    word itself if it has none.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    frequent = -F.col("_best.n") >= F.col("n") * FREQUENCY_RATIO
    judged = (words.join(near, "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(frequent, F.col("_best.word")).alias("form"), F.when(frequent, -F.col("_best.n")).alias("form_n"))
              .checkpoint())
    roots = followed(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
