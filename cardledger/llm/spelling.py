"""Words that are one letter apart, and the common spelling behind each rare one.

A gram dictionary holds the beginnings and ends that many words share. Each word is cut into two grams of
variable length: its shortest beginning and its shortest end that only few words have. One inserted,
deleted or changed letter affects both grams only where they overlap. At all other places two near words share
a gram, so only the short lists of words under equal grams are compared. Where a letter's change affects both
grams, the lists of what stands before and after that letter are merged instead: the word is listed under itself without the letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardledger.llm.working import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A spelling this much more frequent than a near one is what was meant.
DOMINANCE = 10
#: So many words at most share a gram of the dictionary's leaves.
LIST_WORDS = 32
#: Lengths that grams can have.
GRAM_LETTERS = (3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32, 64, 128, 256, 1024)
#: Why words are in one list: an equal first or last gram, a letter left out of one of them, or a letter changed.
_HEAD, _TAIL, _LEFT_OUT, _CHANGED = range(4)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+"), F.lit(0))


def lower_case(word: str) -> Column:
    """A column of words with A-Z, and no other letters, in lower case."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n for every run of letters in all texts, with A-Z in lower case."""
    runs = docs.select(F.explode(letter_runs("text")).alias("word")).where(F.length("word") >= min_letters)
    return (runs.select(lower_case("word").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _with_grams(words: DataFrame, list_words: int) -> DataFrame:
    """Add `head` and `tail`, how many letters each gram has; one more than the word where there is no rare gram."""
    lengths = F.filter(F.array(*map(F.lit, GRAM_LETTERS)), lambda x: x <= F.length("word"))
    sides = words.select("word", F.explode(lengths).alias("letters")).select(
        "word", "letters", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end"))
    gram = F.when(F.col("at_end"), F.right(F.col("word"), F.col("letters"))).otherwise(F.left(F.col("word"), F.col("letters")))
    keyed = sides.select("word", "letters", "at_end", F.xxhash64("at_end", gram).alias("gram"))
    frequent = stored(keyed.groupBy("gram").count().where(F.col("count") > list_words).select("gram"), "frequent-grams")
    longest = (keyed.join(frequent, "gram", "left_semi").groupBy("word")
               .agg(*(F.max(F.when(F.col("at_end") == end, F.col("letters"))).alias(name) for end, name in ((False, "head"), (True, "tail")))))

    def rare(frequent_letters: str) -> Column:
        """The next length after the longest frequent gram; a longer gram is never more frequent."""
        longer = [F.when(F.coalesce(F.col(frequent_letters), F.lit(0)) < x, F.lit(x)) for x in GRAM_LETTERS]
        return F.least(F.coalesce(*longer, F.lit(2**31 - 1)), F.length("word") + 1)

    return words.join(longest, "word", "left").select("word", "n", rare("head").alias("head"), rare("tail").alias("tail"))


def _listed(words: DataFrame) -> DataFrame:
    """Every word under the keys where near words meet it."""
    word, size = F.col("word"), F.length("word")
    # Letters whose change affects both grams; where the grams do not overlap there are none.
    both = F.when(F.col("head") + F.col("tail") > size, F.sequence(F.greatest(size - F.col("tail"), F.lit(0)), F.least("head", size) - 1))

    def without(i: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), i), F.substring(word, i + 2, size))

    def listed(kind: int, *parts: Column) -> Column:
        return F.shiftleft(F.xxhash64(*parts), 2).bitwiseOR(F.lit(kind))

    keys = F.concat(
        F.array(F.when(F.col("head") <= size, listed(_HEAD, F.left(word, F.col("head")))),
                F.when(F.col("tail") <= size, listed(_TAIL, F.right(word, F.col("tail")))),
                F.when(F.col("head") + F.col("tail") > size + 1, listed(_LEFT_OUT, word))),
        F.coalesce(F.array_distinct(F.transform(both, lambda i: listed(_LEFT_OUT, without(i)))), F.array().cast("array<bigint>")),
        F.coalesce(F.transform(both, lambda i: listed(_CHANGED, i, without(i))), F.array().cast("array<bigint>")))
    return words.select(F.explode(keys).alias("key"), "word", "n", "head", "tail").where("key is not null")


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """For every word with near ones: word, n_near and `nearest`, the most frequent near word as (n, word).

    `words` has distinct words in `word` and their counts in `n`. Near words differ by one inserted, left out
    or changed letter. Of equally frequent ones, `nearest` is the first in code-point order.
    """
    lists = _listed(_with_grams(words, list_words))
    together = lists.groupBy("key").agg(F.collect_list(F.struct("word", "n", "head", "tail")).alias("list")).where(F.size("list") > 1)
    pairs = (together.withColumn("one", F.explode("list")).withColumn("other", F.explode("list")).select("key", "one.*", *(
        F.col(f"other.{c}").alias(f"other_{c}") for c in ("word", "n", "head", "tail"))))
    same_head = F.expr("head = other_head and left(word, head) = left(other_word, head)")
    same_tail = F.expr("tail = other_tail and right(word, tail) = right(other_word, tail)")
    kind = F.col("key").bitwiseAND(F.lit(3))
    # Words can meet in several lists; they count in the first of them.
    counts = (F.when(kind == _HEAD, True).when(kind == _TAIL, ~same_head).when(same_head | same_tail, False)
              .otherwise((kind == _CHANGED) | (F.length("word") != F.length("other_word"))))
    near = F.expr("""word <> other_word and abs(length(word) - length(other_word)) <= 1
                     and levenshtein(word, other_word, 1) = 1""")
    return (pairs.where(near).where(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other_word").alias("word"))).alias("best"))
        .select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("nearest")))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where each word of `forms` (word, form) ends up when forms are followed to the last.

    Each step doubles the distance. Counts grow along the way, so that a few steps are enough.
    """
    while True:
        forms = stored(forms, "word-forms")
        further = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        if forms.join(further, "form", "left_semi").isEmpty():
            return forms.select("word", F.col("form").alias("root"))
        forms = forms.join(further, "form", "left").select("word", F.coalesce("next", "form").alias("form"))


def group_spellings(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """The common spelling of every word: word, form, root, n, n_near and form_n.

    `words` has distinct words in `word` and their counts in `n`, as `count_words` returns them. `form` is the most
    frequent near word if it occurs at least `dominance` times as often, otherwise NULL; `root` is the last word that forms lead to.
    Words without near ones have n_near 0 and are their own root. NULL words are left out.
    """
    words = stored(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    near = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("nearest.n") >= dominance * F.col("n"), F.col("nearest")).alias("form")), "near-words")
    roots = _roots(near.where("form is not null").select("word", F.col("form.word").alias("form")))
    return near.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n"))
