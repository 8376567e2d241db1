"""Mix sources to target weights, to the word. Built-in functions only.

Every document draws a hash-random key. Each source is sorted by that key in ranges, the word counts
are summed along the order, and the source is cut where the sum reaches its budget. A budget above
the size of the source takes whole epochs first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline import storage
from frostline.functions import exprs
from frostline.llm import prefix_sums, skew
from frostline.llm.corpus import replace_text, split_words
from frostline.operators.joins import get_shuffle_partitions

# Key ranges are made narrow enough that a source holding every document has no more than this in one.
DOCUMENTS_PER_RANGE = 100_000

_WORD_COUNT = f"bigint(IF(text IS NULL, 0, size({split_words('text')})))"
_DOC_STATS_COLUMNS = [
    "doc_id",
    "source",
    f"{_WORD_COUNT} AS size",
    "xxhash64(text) AS content",
]


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    ``weights`` maps sources to weights (others weigh 0), or is a sequence that is dealt out, over and
    over, to the sources in code-point order, the null source last. Together the sources get ``share``
    times the words of the corpus. None gets more than ``max_epochs`` times its own words; what it
    cannot take is shared among the others by weight. ``seed`` chooses the random order.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (1, 2, 3)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a share that are not negative, and at least one epoch"
            )


def plan_mix(documents: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source`` for every row of ``documents``.

    ``size`` counts words (none in a null text) and ``taken`` those that the mix takes, repeats counted.
    The ``taken`` of a source add up to its rounded ``target``. A null source is a source of its own.
    Repeated rows, and rows with a null or repeated id, are documents like any other.
    """
    sized = documents.selectExpr(*_DOC_STATS_COLUMNS)
    return _allocate_budget(sized, recipe).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_sources(documents: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return the mix that :func:`plan_mix` describes, with the columns of ``documents``.

    A document comes once for each epoch that takes it. The one at which its source is cut ends
    after the last word taken. Documents without words are never taken.
    """
    sized = documents.selectExpr(*_DOC_STATS_COLUMNS, "struct(*) AS row")
    copies = _allocate_budget(sized, recipe).filter("taken > 0")
    copies = copies.selectExpr(
        "row", "size", "explode(sequence(taken, 1, -size)) AS words_left"
    )
    # Each part is a word with the white space before it.
    first_words = (
        r"array_join(slice(split(row.text, '(?<=\\S)(?=\\s)'), 1, int(words_left)), '')"
    )
    return replace_text(
        copies, F.expr(f"IF(words_left >= size, row.text, {first_words})")
    )


def _allocate_budget(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    with storage.ScratchSpace(sized.sparkSession, "mixing") as scratch:
        # ``origin`` is the source as a join key that is never null, and sorts the null source last.
        drawn = skew.with_sampling_key(
            sized, "doc_id, content", recipe.seed, scratch.store
        ).withColumn("origin", F.expr("coalesce(concat('0', source), '1')"))
        sources = scratch.store(
            drawn.groupBy("origin").agg(
                *exprs("sum(size) AS source_size", "count(*) AS n")
            )
        )
        n_words, n_documents = sources.selectExpr(
            "coalesce(sum(source_size), 0)", "coalesce(sum(n), 0)"
        ).first()
        targets = _compute_source_targets(
            scratch.store(_assign_weights(sources, recipe, scratch)),
            recipe.share * n_words,
            recipe,
        )

        # Lots are uniform, so ranges of equal width are equally full and need no sampling.
        range_bits = max(
            4 * get_shuffle_partitions(sized), n_documents // DOCUMENTS_PER_RANGE
        ).bit_length()
        ranged = drawn.withColumn("range", F.shiftright("lot", 63 - range_bits))
        offsets = prefix_sums.compute_range_offsets(
            ranged, ["origin"], F.col("size")
        ).join(targets, "origin")
        summed = prefix_sums.with_prefix_sum(
            ranged, offsets, ["origin"], ["lot"], F.col("size")
        )
        taken = "budget div source_size * size + greatest(0, least(size, budget % source_size - before))"
        cut = summed.withColumn("taken", F.expr(f"IF(size = 0, 0L, {taken})"))
        return storage.materialize(
            cut.drop("origin", "lot", "content", "before", "budget"), "mix"
        )


def _assign_weights(
    sources: DataFrame, recipe: MixConfig, scratch: storage.ScratchSpace
) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        origins = ["1" if source is None else f"0{source}" for source in recipe.weights]
        weights = F.map_from_arrays(
            F.lit(origins), F.lit([float(weight) for weight in recipe.weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weights, "origin"), F.lit(0.0))
        )
    cycle = [float(weight) for weight in recipe.weights]
    turn = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return prefix_sums.with_rank(sources, ["origin"], scratch).withColumn(
        "weight", F.get(F.lit(cycle), turn)
    )


def _compute_source_targets(
    sources: DataFrame, total: float, recipe: MixConfig
) -> DataFrame:
    """Share ``total`` by weight, and share again what the full sources cannot take, until no more of them fill up."""
    most = F.col("source_size") * recipe.max_epochs
    weight = F.col("weight")
    offer, n_full = F.lit(0.0), -1
    while True:
        full = most <= offer
        now_full, in_full, open_weight = sources.select(
            F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, weight))
        ).first()
        if now_full <= n_full or not open_weight:
            break
        offer = F.lit(total - (in_full or 0)) * weight / open_weight
        n_full = now_full
    target = F.least(most.cast("double"), offer)
    return sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("budget"),
    )
