"""Map business roles to DataFrame columns by matching column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillsight.frames import require_columns, stack_expr, nan_as_null_expr
from tillsight.functions.sql import literal, quoted

Keywords = Mapping[str, Sequence[str]]
Binding = Mapping[str, str | None]

# Column name keywords for each role, in priority order.
SALES_ROLES: Keywords = {
    "date": ("date", "order date", "invoice"),
    "sales": ("sales", "revenue", "amount", "total", "price"),
    "product": ("product", "item"),
    "category": ("category", "segment"),
    "gender": ("gender", "sex"),
    "age": ("age",),
}
SEGMENTATION_ROLES: Keywords = {
    "customer": ("customerid", "customer id", "customer", "client"),
    "date": ("invoice date", "date"),
    "total": ("total", "sales", "revenue", "amount"),
    "quantity": ("quantity", "qty"),
    "price": ("unitprice", "unit price", "price", "amount"),
}


def bind_roles(
    df: DataFrame, roles: Keywords, overrides: Binding | None = None
) -> Binding:
    """Map each role to its matching column, or to None if there is no match.

    The highest-priority matching keyword is used, with ties broken by column order. Matching is by
    substring, so ``age`` also matches ``percentage``. Use ``overrides`` to set a role's column
    explicitly, or to disable the role with None.
    """
    overrides = dict(overrides or {})
    unknown_roles = sorted(overrides.keys() - roles.keys())
    if unknown_roles:
        raise ValueError(f"Unknown roles {unknown_roles}; the roles are {list(roles)}.")
    require_columns(df, [name for name in overrides.values() if name is not None])
    matches = {
        role: next(
            (
                name
                for keyword in keywords
                for name in df.columns
                if keyword in name.lower()
            ),
            None,
        )
        for role, keywords in roles.items()
    }
    return matches | overrides


def select_roles(df: DataFrame, binding: Binding) -> DataFrame:
    """Select the bound columns and alias each to its role name."""
    return df.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(role)}"
            for role, name in binding.items()
            if name is not None
        )
    )


def role_report(df: DataFrame, bindings: Mapping[str, Binding]) -> DataFrame:
    """Report the bound column and its non-missing count per workflow and role, in one scan."""
    rows = [
        (
            literal(workflow),
            literal(role),
            literal(name),
            "0L" if name is None else f"filled[{df.columns.index(name)}]",
        )
        for workflow, binding in bindings.items()
        for role, name in binding.items()
    ]
    bound_cols = {name for binding in bindings.values() for name in binding.values()}
    count_exprs = (
        f"count({nan_as_null_expr(df, name) if name in bound_cols else 'NULL'})"
        for name in df.columns
    )
    report_expr = stack_expr(
        rows,
        workflow="string",
        role_name="string",
        column_name="string",
        filled_rows="long",
    )
    return df.selectExpr(f"array({', '.join(count_exprs)}) AS filled").selectExpr(
        report_expr
    )
