"""Lemmatise nouns using a lexicon table.

A lexicon has the columns ``form`` and ``lemma``. A base noun is a form that maps to itself; any
other row maps an irregular form to its lemma. Regular plurals need not be listed.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillsight.frames import TooManyRowsError, aggregate, collect_bounded, with_columns
from tillsight.functions.sql import literal, quoted
from tillsight.storage import stage

# Maps regular English plural suffixes to their singular suffixes.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

MAX_BROADCAST_FORMS = 1_000_000


def build_lemma_table(lexicon: DataFrame) -> DataFrame:
    """Build a ``token`` to ``lemma`` lookup table of all tokens that lemmatisation changes.

    A token's candidates are itself and its irregular lemmas or, if it has none, its singular forms.
    The shortest candidate that is a base noun is selected. Ties go to the token itself, then to the
    first in code point order. Pluralising the base nouns enumerates every token the suffix rules
    can match, so the table depends only on the lexicon, not on the input text.
    """
    base_nouns_df = lexicon.filter("form = lemma").selectExpr("lemma", "lemma AS base")
    plural_exprs = ", ".join(
        f"if(endswith(base, {literal(singular)}), "
        f"concat(left(base, length(base) - {len(singular)}), {literal(plural)}), NULL)"
        for plural, singular in PLURAL_ENDINGS.items()
    )
    regular_forms_df = base_nouns_df.selectExpr(
        f"explode(array_compact(array({plural_exprs}))) AS token",
        "base",
        "'regular' AS route",
    )
    lexicon_forms_df = lexicon.join(base_nouns_df, "lemma", "left").selectExpr(
        "form AS token", "base", "if(form = lemma, 'self', 'irregular') AS route"
    )
    best_lemma_template = "min(struct(length(base), base != token, base)) FILTER (WHERE base IS NOT NULL AND {})"
    candidates_df = aggregate(
        lexicon_forms_df.unionByName(regular_forms_df),
        ["token"],
        "bool_or(route = 'irregular') AS is_irregular",
        best_lemma_template.format("route != 'regular'") + " AS by_list",
        best_lemma_template.format("route != 'irregular'") + " AS by_rule",
    )
    lemmas = candidates_df.selectExpr(
        "token", "if(is_irregular, by_list.base, by_rule.base) AS lemma"
    )
    return lemmas.filter("lemma != token")


def lemmatize_tokens(
    df: DataFrame,
    key: str,
    tokens: str,
    lexicon: DataFrame | None,
    max_broadcast_forms: int | None = None,
) -> DataFrame:
    """Replace each token in an array column with its lemma. This is a no-op without a lexicon.

    A lemma table within the size limit is broadcast for a map-side lookup. A larger one is joined
    to the exploded tokens, which are then regrouped by the unique column ``key``.
    """
    if lexicon is None:
        return df
    lemmas = build_lemma_table(lexicon)
    try:
        collected_lemmas = collect_bounded(
            lemmas, max_broadcast_forms or MAX_BROADCAST_FORMS, "word forms"
        )
    except TooManyRowsError:
        return _lemmatize_by_join(df, key, tokens, stage(lemmas))
    return _lemmatize_by_lookup(df, tokens, collected_lemmas)


def _lemmatize_by_lookup(df: DataFrame, tokens: str, lemmas: pa.Table) -> DataFrame:
    """Look up lemmas with Arrow's hash kernel, since Spark SQL map lookups are linear scans."""
    broadcast_lemmas = df.sparkSession.sparkContext.broadcast(
        (lemmas["token"].combine_chunks(), lemmas["lemma"].combine_chunks())
    )

    @F.arrow_udf(ArrayType(StringType()))
    def lemmatize(token_arrays: pa.Array) -> pa.Array:
        forms, base_forms = broadcast_lemmas.value
        matched_lemmas = base_forms.take(pc.index_in(token_arrays.values, forms))
        lemmatized = pc.coalesce(matched_lemmas, token_arrays.values)
        return pa.ListArray.from_arrays(
            token_arrays.offsets, lemmatized, mask=token_arrays.is_null()
        )

    return df.withColumn(tokens, lemmatize(quoted(tokens)))


def _lemmatize_by_join(
    df: DataFrame, key: str, tokens: str, lemmas: DataFrame
) -> DataFrame:
    """Lemmatise by joining the exploded tokens to the lemma table.

    The lemma table is materialised, so both join sides read directly from a shuffle. Adaptive query
    execution requires this to split the skewed partitions caused by very frequent tokens.
    """
    exploded_df = df.selectExpr(
        f"{quoted(key)} AS _key", f"posexplode({quoted(tokens)}) AS (place, token)"
    )
    lemma_arrays_df = aggregate(
        exploded_df.join(lemmas, "token", "left"),
        ["_key"],
        "sort_array(collect_list(struct(place, coalesce(lemma, token) AS word))).word AS _lemmas",
    )
    joined_df = df.join(lemma_arrays_df, F.expr(f"{quoted(key)} = _key"), "left")
    lemmatized_df = with_columns(
        joined_df, {tokens: f"coalesce(_lemmas, {quoted(tokens)})"}
    )
    return lemmatized_df.drop("_key", "_lemmas")
