"""Row selection that keeps expensive per-row expressions evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows_where(df: DataFrame, cond: Column | str, cols: list[str],
               fail_message: Column | None = None) -> DataFrame:
    """The rows of ``df`` where ``cond`` holds, with columns ``cols``.

    A plain ``where`` over computed columns lets the optimizer copy those
    computations into the pushed-down filter, so a line parser would run
    twice per row and its generated code would grow past what the JIT
    compiles.  Emitting each kept row through a generator (an array of zero
    or one struct) evaluates every expression once.  With ``fail_message``
    a row failing ``cond`` stops the job with that message instead of being
    skipped; the check sits in the generator, so column pruning cannot
    remove it.
    """
    cond = F.expr(cond) if isinstance(cond, str) else cond
    rec = F.struct(*[F.col(c) for c in cols])
    rec_type = df.select(rec.alias("r")).schema["r"].dataType
    empty = F.array().cast(T.ArrayType(rec_type))
    otherwise = empty if fail_message is None else F.raise_error(fail_message).cast(T.ArrayType(rec_type))
    return df.select(F.inline(F.when(cond, F.array(rec)).otherwise(otherwise)))
