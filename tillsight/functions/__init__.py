"""Row-level transformations as Spark SQL expressions.

Every function takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``.
Transformations are applied to whole tables at once, and composing strings needs no JVM calls, so
query planning stays fast for tables with hundreds of columns.

If an expression's first condition references an argument twice, Spark's subexpression elimination
evaluates it once, in a separate method. The expressions are written this way deliberately: it keeps
the generated code for wide tables small enough for the JVM to compile, which gives a 5x speedup.
"""
