"""Word puzzles over a word list: anagram classes, anagram pairs, and the words whose
letters fit inside a phrase (a containment join).

The containment join compares letters, not words: words that are anagrams of each other
fit the same phrases and leave the same letters, so each anagram class is compared once.
A class is keyed by its globally rarest character, and each phrase looks for the keys
among its own distinct characters, so every fitting pair meets exactly once.  Bit sets
rule out most other pairs inside the join, before an exact multiset check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.text import code_points, letter_signature, simple_lower
from orrery.session import spread


def distinct_words(lexicon: DataFrame, col: str = "word") -> DataFrame:
    """Words as stored (no trimming), empty strings dropped, each once."""
    return lexicon.where(F.length(col) > 0).select(col).distinct()


def anagram_classes(words: DataFrame) -> DataFrame:
    """One row per signature: its words sorted ascending and their number."""
    return (words.groupBy(letter_signature("word").alias("signature"))
            .agg(F.sort_array(F.collect_list("word")).alias("words"))
            .select("signature", "words", F.size("words").cast("int").alias("n_words")))


def anagram_pairs(words: DataFrame) -> DataFrame:
    """Every ordered pair of words with equal signatures, each word paired with itself too."""
    signed = words.select("word", letter_signature("word").alias("signature"))
    other = signed.select(F.col("word").alias("anagram"), "signature")
    return signed.join(other, "signature").select("word", "anagram")


def token_mask(tokens, seed: int) -> F.Column:
    """63-bit set of hashed tokens: a word can fit a phrase only if its mask is a
    subset of the phrase's (a cheap test before the exact multiset check)."""
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda acc, t: acc.bitwiseOR(
        F.pow(F.lit(2.0), F.pmod(F.hash(F.lit(seed), t), F.lit(63))).cast("long")))


_TAG = "\u0000"


def occurrence_tokens(text) -> F.Column:
    """The text's characters sorted, each tagged with its occurrence number
    (``a#1, a#2, b#1`` with an invisible separator), so multiset operations become
    set operations: containment is ``size(array_except(small, big)) == 0`` and
    the difference is ``array_except(big, small)``, still sorted."""
    chars = F.array_sort(code_points(text))
    return F.transform(chars, lambda c, i: F.concat(
        c, F.lit(_TAG), (i - F.array_position(chars, c) + 1).cast("string")))


def _with_tokens(df: DataFrame, letters: str, prefix: str) -> DataFrame:
    """``df`` plus the occurrence tokens of its ``letters`` and two masks of them."""
    tokens = df.withColumn(f"{prefix}_tokens", occurrence_tokens(letters))
    return tokens.select("*", *[token_mask(F.col(f"{prefix}_tokens"), i).alias(f"{prefix}_mask{i}") for i in (0, 1)])


def fitting_words(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``(phrase, word, remainder)`` for each word whose lower-cased letters all fit in
    the phrase's letters (its characters other than spaces, lower-cased).

    ``remainder`` is the phrase letters minus the word's, sorted and joined.
    """
    classes = anagram_classes(words)
    chars = classes.select("signature", F.explode(F.array_distinct(code_points("signature"))).alias("_key"))
    rarity = chars.groupBy("_key").agg(F.count(F.lit(1)).alias("_freq"))
    keys = chars.join(rarity, "_key").groupBy("signature").agg(F.min(F.struct("_freq", "_key"))["_key"].alias("_key"))
    w = _with_tokens(classes.join(keys, "signature").select("_key", "signature", "words"), "signature", "_w")
    w = spread(w, "_w_mask0")  # both sides are small for the pairs they make, and either may be sent to all tasks

    p = phrases.select("phrase", simple_lower(F.regexp_replace("phrase", " ", "")).alias("_letters"))
    p = spread(p, "_letters")  # by the phrase itself it may be dealt already, over too few tasks
    p = _with_tokens(p, "_letters", "_p").withColumn("_key", F.explode(F.array_distinct(code_points("_letters"))))

    inside = [F.col(f"_w_mask{i}").bitwiseAND(F.bitwise_not(F.col(f"_p_mask{i}"))) == 0 for i in (0, 1)]
    candidates = p.join(w, "_key").where(inside[0] & inside[1])
    # The word's letters are all in the phrase if taking them away leaves as many fewer; computed once for both uses.
    left = F.filter(F.array(F.array_except("_p_tokens", "_w_tokens")),
                    lambda rest: F.size(rest) == F.size("_p_tokens") - F.size("_w_tokens"))
    fits = candidates.select("phrase", "words", F.explode(left).alias("_left"))
    remainder = F.array_join(F.transform("_left", lambda t: F.substring(t, 1, 1)), "")
    return fits.select("phrase", "words", remainder.alias("remainder")).select(
        "phrase", F.explode("words").alias("word"), "remainder")
