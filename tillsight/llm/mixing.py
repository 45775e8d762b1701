"""Mix sources to target weights by Poisson replication, using only Spark SQL.

Each document's copy count is drawn from a Poisson distribution whose mean gives its source the
target share. Sampling and output order use seeded hashes, so results are deterministic across
reruns and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import (
    aggregate,
    broadcast_if_small,
    create_local_df,
    require_columns,
)
from tillsight.functions.sql import literal, quoted
from tillsight.llm.documents import (
    KEY_COLUMNS,
    pack_columns,
    select_keyed_text,
    serialize_row,
    text_or_empty,
    unpack_columns,
)
from tillsight.storage import stage

_IDENTITY_COLUMNS = [*KEY_COLUMNS, "others"]

# Larger means are sampled as a sum of smaller draws, because exp(-mean) would underflow.
_MAX_POISSON_MEAN = 256

# Inverse CDF: the smallest k whose cumulative probability exceeds ``chance``. The tail
# probability beyond the last k is negligible at double precision.
_POISSON_QUANTILE = """aggregate(
    sequence(1, int(mean + 9 * sqrt(mean) + 16)),
    named_struct('k', 0, 'mass', exp(-mean), 'total', exp(-mean)),
    (so_far, k) -> if(so_far.total > chance, so_far, named_struct(
        'k', k, 'mass', so_far.mass * mean / k, 'total', so_far.total + so_far.mass * mean / k)),
    so_far -> so_far.k)"""


def compute_source_sizes(
    docs: DataFrame,
    size_column: str | None = None,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute the total ``size`` of each ``source``, treating null as a separate source.

    A document's size is its UTF-8 byte length, or ``size_column`` (such as a token count) if given,
    plus one for the end marker. A source with only empty texts therefore has a nonzero size.
    """
    require_columns(docs, [source_column, size_column or text_column])
    size_expr = (
        quoted(size_column)
        if size_column
        else f"octet_length({text_or_empty(text_column)})"
    )
    source_expr = f"cast({quoted(source_column)} AS string) AS source"
    return stage(
        aggregate(docs, [source_expr], f"sum(greatest({size_expr}, 0) + 1L) AS size")
    )


def compute_temperature_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weight sources by ``size ** exponent``: 1 keeps the natural mix, and 0 gives equal shares."""
    return sizes.selectExpr(
        "source", f"pow(size, {literal(float(exponent))}) AS weight"
    )


def compute_sampling_rates(
    sizes: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's target ``share`` and the sampling ``rate`` needed to reach it.

    The mix is ``epochs`` times as large as the corpus. Weights are normalised over the sources in
    ``sizes``, and duplicate entries for a source are summed. Sources without a finite, positive
    weight get a rate of 0.
    """
    if not 0 <= epochs < float("inf"):
        raise ValueError("The number of epochs must be finite and not negative.")
    if isinstance(weights, Mapping):
        weights = create_local_df(
            sizes.sparkSession, weights.items(), "source string, weight double"
        )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = aggregate(
        valid_weights, ["source AS listed"], "sum(double(weight)) AS weight"
    )
    weighted = stage(sizes.join(source_weights, F.expr("source <=> listed"), "left"))
    total_weight, total_size = weighted.selectExpr(
        "sum(weight)", "double(sum(size))"
    ).first()
    share_expr = f"coalesce(weight / {literal(total_weight)}, 0)"
    rate_expr = f"{share_expr} * {literal(epochs * (total_size or 0.0))} / size"
    return weighted.selectExpr(
        "source", "size", f"{share_expr} AS share", f"{rate_expr} AS rate"
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 42,
    with_key: bool = True,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each row at its source's ``rate`` and return the copies in a global random order.

    Input columns are preserved, and ``with_key`` adds the ``shuffle_key`` used for sorting. Null
    sources and null or empty texts are sampled normally; sources without a rate are dropped.
    Duplicate rows are sampled independently, and their copies are distributed like any others.
    Texts are shuffled only once if an initial scan finds no duplicate ids.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source_expr = f"cast({quoted(source_column)} AS string) AS own_source"
    metadata_expr = f"{serialize_row(docs.drop(text_column))} AS others"
    rows = select_keyed_text(
        docs,
        id_column,
        text_column,
        f"{pack_columns(docs)} AS document",
        source_expr,
        metadata_expr,
    )
    rates = broadcast_if_small(rates.select("source", "rate").filter("rate > 0"))
    with_rates = rows.join(rates, F.expr("own_source <=> source"))
    if aggregate(rows, ["id"], "count(*) AS rows").filter("rows > 1").isEmpty():
        draws = _split_into_draws(with_rates, seed)
    else:
        # Identical rows share a hash, so sum their rates: a sum of Poisson draws is also Poisson.
        agg_exprs = ["first(document) AS document", "count(*) * max(rate) AS rate"]
        draws = _split_into_draws(
            aggregate(with_rates, _IDENTITY_COLUMNS, *agg_exprs), seed
        ).repartition(num_partitions, "lot")
    sampled = draws.selectExpr(
        "*", "shiftrightunsigned(lot, 11) * pow(2, -53) AS chance"
    )
    sampled = sampled.selectExpr("document", "lot", f"{_POISSON_QUANTILE} AS copies")
    copies = sampled.selectExpr(
        "document", "lot", "posexplode(array_repeat(0, copies))"
    )
    copies = copies.selectExpr(
        "document", "shiftrightunsigned(xxhash64(lot, pos), 1) AS turn"
    )
    # Keys are uniform, so their high bits give balanced range partitions without a sampling pass.
    partition_id = F.expr(
        f"int(shiftright(shiftright(turn, 31) * {num_partitions}, 32))"
    )
    shuffled = copies.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("turn")
    return unpack_columns(
        shuffled, "document", **({"shuffle_key": F.col("turn")} if with_key else {})
    )


def _split_into_draws(with_rates: DataFrame, seed: int) -> DataFrame:
    """Split each document's ``rate`` into draws, each with a ``mean`` and seeded hash (``lot``)."""
    num_draws = f"ceil(rate / {_MAX_POISSON_MEAN})"
    return with_rates.selectExpr(
        "*", f"explode(sequence(1, {num_draws})) AS draw"
    ).selectExpr(
        "document",
        f"rate / {num_draws} AS mean",
        f"xxhash64({literal(seed)}, {', '.join(_IDENTITY_COLUMNS)}, draw) AS lot",
    )
