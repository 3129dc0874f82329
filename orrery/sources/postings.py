"""Question/answer posting lines: ``posting_type,id,accepted_answer,parent_id,score[,tag]``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUESTION, ANSWER = 1, 2
_INTEGER = r"^-?[0-9]+\z"


def _is_int(c: Column) -> Column:
    return c.rlike(_INTEGER)


def parse_posting_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed postings and rejected lines with a reason.

    Fields split on ',' with no quoting; empty id fields are null; the sixth
    field is the tag, verbatim; fields after the sixth are ignored.
    """
    f = F.split(F.col("line"), ",", -1)
    n = F.size(f)
    ptype, pid, acc, parent, score = (F.get(f, i) for i in range(5))
    typed = lines.select(
        "line", n.alias("_n"),
        ptype.alias("_t"), pid.alias("_id"), acc.alias("_acc"), parent.alias("_par"), score.alias("_sc"),
        F.get(f, 5).alias("tag"))
    t, i, a, p, s = (F.col(c) for c in ("_t", "_id", "_acc", "_par", "_sc"))
    def optional_ok(c: Column) -> Column:
        return (c == "") | _is_int(c)
    reason = (F.when(F.col("_n") < 5, F.lit("fewer than 5 fields"))
              .when(~(_is_int(t) & _is_int(i) & _is_int(s)), F.lit("type, id or score is not an integer"))
              .when(~(optional_ok(a) & optional_ok(p)), F.lit("accepted answer or parent is not an integer"))
              .when(t.try_cast("int").isNull() | s.try_cast("int").isNull() | i.try_cast("long").isNull()
                    | (a != "") & a.try_cast("long").isNull() | (p != "") & p.try_cast("long").isNull(),
                    F.lit("integer out of range"))
              .when(~t.try_cast("int").isin(QUESTION, ANSWER), F.lit("unknown posting type")))
    checked = typed.withColumn("_reason", reason)
    postings = checked.where(F.col("_reason").isNull()).select(
        t.cast("int").alias("posting_type"),
        i.cast("long").alias("id"),
        F.when(a != "", a.cast("long")).alias("accepted_answer"),
        F.when(p != "", p.cast("long")).alias("parent_id"),
        s.cast("int").alias("score"),
        "tag")
    rejects = checked.where(F.col("_reason").isNotNull()).select("line", F.col("_reason").alias("reason"))
    return postings, rejects
