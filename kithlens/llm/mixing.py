"""Mixing a corpus to target shares of tokens per source, language and topic, all three at once.

Iterative proportional fitting gives each cell, that is each combination of the three, a weight: it
scales the cells to one dimension's targets after another until they stop changing. A document is
then drawn with its cell's weight as its probability. No document is drawn twice, so the fit counts
a weight above 1 as 1 and makes up the difference from other cells. A value with too few tokens for
its target gives all it has, and the others share the shortfall in proportion.

Only built-in functions are used, and no text is shuffled while the cells fit a broadcast.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.functions.draws import random_uniform
from kithlens.llm.arrays import let
from kithlens.operators.joins import broadcast_if_small
from kithlens.storage.scratch import ScratchTable, materialize

# Either a weight per value, where values that are not named get none, or an exponent for each
# value's own number of tokens: 1 keeps the natural shares and 0 makes them equal.
Target = Mapping[str, float] | float

DIMENSIONS = ("source", "lang", "topic")
DEFAULT_TARGETS: Mapping[str, Target] = dict.fromkeys(DIMENSIONS, 0.7)

# The value that stands for null in a dimension.
UNKNOWN = "unknown"

# Up to this many cells are fitted inside one task, several sweeps to a job. More are fitted with joins.
MAX_CELLS_IN_ONE_TASK = 200_000
_SWEEPS_PER_CHECK = 4
_MAX_WEIGHT = 1e6


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space, which stands in for tokens where none are counted yet."""
    return F.regexp_count(text, F.lit(r"\S+"))


def lexical_topic(text: Column, bits: int = 3) -> Column:
    """One of 2 ** `bits` topics for a corpus that has no topic labels; texts with like vocabulary tend to share it.

    Each bit is the side of a random hyperplane on which the counts of the text's long words lie.
    """
    hashes = F.transform(
        F.regexp_extract_all(text, F.lit(r"\p{L}{7,}+"), 0),
        lambda word: F.xxhash64(F.lower(word)),
    )

    def side(values: Column, bit: int) -> Column:
        ones = F.size(F.filter(values, lambda value: F.getbit(value, F.lit(bit)) == 1))
        return (2 * ones > F.size(values)).cast("int") * 2**bit

    number = let(hashes, lambda values: sum(side(values, bit) for bit in range(bits)))
    return F.concat(F.lit("topic"), number.cast("string"))


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    share: float = 0.6,
    topic: Column | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """(document, source, lang, topic, n_tokens, probability, selected) for every row; `document` is that row.

    The selected rows hold `share` of all tokens, and meet the `targets` of each dimension named, in
    expectation. `topic` and `tokens` default to `lexical_topic` and `word_count` of the whole text.

    A null source, language or topic is the value `UNKNOWN`. A null or empty text has no tokens and
    goes with its cell; a cell without tokens is not drawn from. The draw is a hash of the seed, the
    id and the length, so repeated rows share one fate on any cluster and null ids are drawn too.
    An empty table gives no rows. Columns of any name are safe inside `document`.
    """
    if unknown := set(targets) - set(DIMENSIONS):
        raise ValueError(f"no such dimension: {', '.join(sorted(unknown))}")
    text = F.col("text")
    values = (
        F.col("source"),
        F.col("lang"),
        lexical_topic(text) if topic is None else topic,
    )
    described = documents.select(
        F.struct("*").alias("document"),
        *[
            F.coalesce(value.cast("string"), F.lit(UNKNOWN)).alias(name)
            for name, value in zip(DIMENSIONS, values)
        ],
        F.greatest(word_count(text) if tokens is None else tokens, F.lit(0))
        .cast("bigint")
        .alias("n_tokens"),
    )
    cells = rake(
        described.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")),
        targets,
        share,
    )
    calibrated = described.join(
        broadcast_if_small(cells.drop("tokens")), list(DIMENSIONS), "left"
    )
    selected = random_uniform(seed, "mixing", "document.doc_id", "n_tokens") < F.col(
        "probability"
    )
    return calibrated.select(
        *described.columns, "probability", selected.alias("selected")
    )


def sample_mixture(documents: DataFrame, **settings) -> DataFrame:
    """The rows that `mix_documents` selects with these settings, unchanged."""
    return mix_documents(documents, **settings).filter("selected").select("document.*")


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    share: float,
    tolerance: float = 1e-5,
    max_sweeps: int = 200,
    max_cells_in_one_task: int = MAX_CELLS_IN_ONE_TASK,
) -> DataFrame:
    """Add the `probability` of drawing from each of the `cells`, which have the dimensions and `tokens`.

    The fit ends when a few sweeps move less than `tolerance` of the drawn tokens. Targets that
    contradict each other end in a compromise that favours the last dimension named.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    columns = cells.columns
    table = ScratchTable(cells.sparkSession)
    tokens, weight = F.col("tokens"), F.col("weight")
    start = F.when(tokens > 0, float(share)).otherwise(0.0)
    cells = table.store(
        cells.withColumn("weight", start), cells=F.count("*"), tokens=F.sum(tokens)
    )
    budget = share * (table.metrics["tokens"] or 0)
    few = table.metrics["cells"] <= max_cells_in_one_task
    counted = cells
    for dimension, target in targets.items():
        cells = cells.join(
            _target_token_counts(counted, dimension, target, budget), dimension
        )
    cells = table.store(cells)

    probability = F.least(weight, F.lit(1.0))
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        cells = (cells.coalesce(1) if few else cells).withColumn("before", probability)
        for dimension in list(targets) * _SWEEPS_PER_CHECK:
            scale = F.coalesce(F.try_divide(f"{dimension}_goal", "margin"), F.lit(0.0))
            cells = _with_marginal_total(cells, dimension, tokens * probability, few)
            cells = cells.withColumn(
                "weight", F.least(weight * scale, F.lit(_MAX_WEIGHT))
            ).drop("margin")
        cells = table.store(
            cells, moved=F.sum(tokens * F.abs(probability - F.col("before")))
        )
        if (table.metrics["moved"] or 0) <= tolerance * budget:
            break
    return cells.select(*columns, probability.alias("probability"))


def _target_token_counts(
    cells: DataFrame, dimension: str, target: Target, budget: float
) -> DataFrame:
    """The tokens to draw for each value of a dimension: in proportion to its target, but no more than it has."""
    total = F.sum("tokens")
    if isinstance(target, Mapping):
        if min(target.values(), default=-1) < 0:
            raise ValueError(
                f"the targets for {dimension} must name a value and hold no negative weight"
            )
        entries = chain.from_iterable(
            (F.lit(value), F.lit(float(wish))) for value, wish in target.items()
        )
        wish = F.coalesce(
            F.try_element_at(F.create_map(*entries), F.col(dimension)), F.lit(0.0)
        )
    else:
        wish = F.pow(total, target)
    values = cells.groupBy(dimension).agg(
        total.alias("tokens"), F.when(total > 0, wish).otherwise(0.0).alias("wish")
    )
    level = 0.0
    while True:
        exhausted = F.col("tokens") < level * F.col("wish")
        left = budget - F.sum(F.when(exhausted, F.col("tokens")).otherwise(0))
        raised = (
            values.agg(
                F.try_divide(left, F.sum(F.when(~exhausted, F.col("wish"))))
            ).first()[0]
            or 0
        )
        if raised <= level * (1 + 1e-9):
            return values.select(
                dimension,
                F.least("tokens", level * F.col("wish")).alias(f"{dimension}_goal"),
            )
        level = raised


def _with_marginal_total(
    cells: DataFrame, dimension: str, amount: Column, few: bool
) -> DataFrame:
    """Add `margin`: the sum of `amount` over the cells with the same value in a dimension."""
    if few:
        return cells.withColumn(
            "margin", F.sum(amount).over(Window.partitionBy(dimension))
        )
    cells = materialize(cells)
    return cells.join(
        materialize(cells.groupBy(dimension).agg(F.sum(amount).alias("margin"))),
        dimension,
    )
