"""Group spelling variants: words one edit apart, each pointed at a far more frequent one.

Two words are near if one inserted, deleted or replaced code point turns one into
the other. Near words are found along a trie of all words. Its edges are a table
(level, node, label), where a node is the text read so far. A state is a word, how
much of it has been read, the node reached and the edits made. States without an
edit are the word's own prefixes. At every level they take up their edit on an edge
that differs from the word, and states with an edit follow the one edge that equals
it. A state that ends together with its word has found a near word.

An edit leaves the first or the second half of a word whole. So words are read
forwards with edits after the middle, and backwards with edits before it: near the
root, where a node has edges to every letter, no state branches. A node has at most
one edge for each letter, however many words go through it. Deeper levels read
several code points at once, so a very long word takes few levels.

Nulls and odd input: null and empty words, and words that hold U+0000, are left out.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penscore.session import scratch_path
from penscore.sources.stores import materialize

END = "\0"
# Depths up to this one are read by single code points.
SINGLE_STEPS = 14
# Every form has this many times the occurrences of its variant.
RATIO = 10


def levels(longest: int) -> list[tuple[int, int]]:
    """Depth and step of each level of a trie whose longest path has ``longest`` code points."""
    found, depth = [], 1
    while depth < longest:
        step = 1 if depth < SINGLE_STEPS else max(2, depth // 4)
        found.append((depth, step))
        depth += step
    return found


def _paths(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, with marks at both ends, and where its first edit may be."""
    half = F.floor(F.length("word") / 2)
    ahead = words.select(F.concat(F.lit(">"), "word", F.lit(END)).alias("path"), (half + 1).alias("intact"))
    back = F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("path")
    return ahead.union(words.select(back, (F.length("word") - half + 1).alias("intact")))


def _at_levels(paths: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Every path at the levels where an edit may lie: its node there and what it reads next."""
    table = F.array(*[
        F.struct(F.lit(k).alias("level"), F.lit(depth).alias("depth"), F.lit(step).alias("step"))
        for k, (depth, step) in enumerate(steps)
    ])
    # A word's near words reach back no further than the word itself does.
    reached = F.filter(
        table, lambda at: (at["depth"] < F.length("path")) & (at["depth"] + at["step"] > F.col("intact"))
    )
    return paths.select("path", F.explode(reached).alias("at")).select(
        "path", "at.*",
        F.expr("substring(path, 1, at.depth)").alias("node"),
        F.expr("substring(path, at.depth + 1, at.step)").alias("own"),
    )


def _first_edits(places: DataFrame, edges: DataFrame) -> DataFrame:
    """States that have just made their edit: (level, path, taken, node)."""
    # A node's length tells its level.
    met = places.join(edges.drop("level"), "node").where("label <> own")
    more = F.expr("substring(path, depth + 1, step + 1)")
    # Each pair is found from its longer word, or from the lesser of two equally long ones.
    single = F.col("step") == 1
    replaced = (
        (F.length("label") == F.length("own")) & (F.col("label") > F.col("own"))
        & (F.endswith("label", F.lit(END)) == F.endswith("own", F.lit(END)))
        & (single | (F.levenshtein("label", "own", 1) == 1))
    )
    deleted = F.when(single, F.col("label") == F.substring(more, 2, 1)).otherwise(
        (F.length("label") + 1 == F.length(more)) & (F.levenshtein("label", more, 1) == 1)
    )
    # One edge can be both, as in "bé": "é" replaces "b", or "b" is deleted.
    taken = F.array(F.when(replaced, F.length("own")), F.when(deleted, F.length(more)))
    return met.withColumn("read", F.explode(F.array_compact(taken))).select(
        (F.col("level") + 1).alias("level"), *_moved(F.col("depth") + F.col("read"))
    )


def _moved(taken: Column) -> list[Column]:
    """A state that has followed an edge; it goes on unless its node is a whole word."""
    node = F.concat("node", "label")
    return [F.col("path"), taken.alias("taken"), node.alias("node"), (~F.endswith(node, F.lit(END))).alias("open")]


def _stored(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct words that differ by one edit, in both directions."""
    spark, paths = words.sparkSession, _paths(words)
    shortest, longest = paths.agg(F.min("intact"), F.max(F.length("path"))).first()
    if longest is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    steps = levels(longest)
    places = _at_levels(paths, steps)
    edges = _stored(places.select("level", "node", F.col("own").alias("label")).distinct(), scratch_path(spark, "trie_edges"), "level")
    # The states of each level are written once, below one folder, and read again by the next.
    folder = scratch_path(spark, "trie_states")
    born = _stored(_first_edits(places, edges), f"{folder}/step=0", "open")
    states, every = born.limit(0).drop("level"), [f"{folder}/step=0"]
    for level, (depth, step) in enumerate(steps):
        if depth <= shortest:
            continue
        here = states.union(born.where(F.col("level") == level).drop("level")).where("open")
        moved = here.withColumn("label", F.expr(f"substring(path, taken + 1, {step})")).join(
            edges.where(F.col("level") == level).drop("level"), ["node", "label"]
        )
        every.append(f"{folder}/step={level + 1}")
        states = _stored(moved.select(*_moved(F.col("taken") + F.length("label"))), every[-1], "open")
    reached = spark.read.schema(states.schema).option("basePath", folder).parquet(*every)
    ended = reached.where(~F.col("open") & (F.col("taken") == F.length("path")))

    def word(path: str):
        inner = F.expr(f"substring({path}, 2, length({path}) - 2)")
        return F.when(F.startswith(path, F.lit(">")), inner).otherwise(F.reverse(inner))

    pairs = ended.select(word("path").alias("word"), word("node").alias("near"))
    return pairs.union(pairs.select("near", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """forms: (word, form). Follow forms to the last one; every step multiplies the occurrences."""
    known = forms.select("word", F.col("form").alias("root"))
    while True:
        known = materialize(known, "word_roots")
        further = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if known.join(further, "root", "left_semi").isEmpty():
            return known
        known = known.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def group_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, ratio: int = RATIO) -> DataFrame:
    """The form and root of every word among ``occurrences`` (one row per occurrence, column ``word``).

    Words have at least ``shortest`` code points and ``least`` occurrences. A word's
    form is its near word with most occurrences (the first in code-point order of
    equally frequent ones), if that has at least ``ratio`` times its own; ``ratio``
    must exceed 1. The root is the last word reached by following forms.

    Returns word, n, n_near, form, form_n and root.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could point at each other")
    fit = (F.length("word") >= max(1, shortest)) & ~F.contains("word", F.lit(END))
    counted = occurrences.where(fit).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    words = materialize(counted, "word_counts")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), "n"), "near")
    # The greatest count first, then the least word: a minimum of (-n, word).
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    )
    joined = words.join(best, "word", "left")
    frequent = -F.col("best.less") >= F.col("n") * ratio
    found = materialize(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
