"""Apply partial updates to a keyed table, with or without history, in built-in operators only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from servery.functions.sql import exprs
from servery.operators.joins import lookup, lookup_null_safe, union_all
from servery.operators.ordering import number_rows, running_by_seq
from servery.operators.searching import first_at_least
from servery.sources.scratch import stage


def apply_changes(
    stored: DataFrame, changes: DataFrame, key: Sequence[str], stamp: str
) -> DataFrame:
    """The table after `changes`, which must all be applicable in `seq` order.

    A change has the key, `seq`, an `action` and any of the table's columns. An INSERT sets all
    columns, an UPDATE those listed in `named`, even to null. Column `stamp` receives the `seq` of a
    row's last change. The changes are first netted per key, so only one row per key is joined.
    """
    if "named" not in changes.columns:
        changes = changes.selectExpr("*", "CAST(NULL AS array<string>) AS named")
    patched = [
        column
        for column in changes.columns
        if column in stored.columns and column not in (*key, stamp)
    ]
    last_values = (
        f"max_by(struct({column} AS value), IF(action = 'INSERT' OR array_contains(named, '{column}'), seq, NULL))"
        f" AS _new_{column}"
        for column in patched
    )
    net = changes.groupBy(*key).agg(
        *exprs(
            "max(seq) AS _seq",
            "max_by(action, IF(action = 'UPDATE', NULL, seq)) AS _fate",
            *last_values,
        )
    )

    updates = {
        column: f"IF(_new_{column} IS NULL, {column}, _new_{column}.value)"
        for column in patched
    }
    updates[stamp] = f"coalesce(_seq, {stamp})"
    matched = (
        lookup(stored, net, key[0])
        if len(key) == 1
        else lookup_null_safe(stored, net, key)
    )
    surviving = matched.filter("_fate IS NULL").selectExpr(
        *(f"{updates.get(column, column)} AS {column}" for column in stored.columns)
    )
    inserted = net.filter("_fate = 'INSERT'").selectExpr(
        *key,
        f"_seq AS {stamp}",
        *(f"_new_{column}.value AS {column}" for column in patched),
    )
    return union_all([surviving, inserted])


def forward_fill_patches(
    patches: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Give each back-dated patch the values of all `columns` that hold from its `event_time`, and the `next_time`.

    Patches apply in `seq` order. Each sets the columns that are `named` and takes the others from the version that
    is valid at its time just then; a key's first patch names all. Columns must survive a cast to text and back.

    In time order, a patch's values reach up to the next patch that was applied before it. These stretches nest,
    so a column's value comes from the innermost that sets it: the last to begin at the same depth. Depth and
    value are running aggregates, which divide a hot key's time line among tasks.
    """
    ordered = number_rows(patches, [key, "event_time", "seq"], "place")
    seniority = ordered.selectExpr(key, "~seq AS value", "place").withColumnRenamed(
        "place", "seq"
    )
    reaching = stage(first_at_least(ordered, seniority, key, "place + 1", "~seq"))

    fields = ", ".join(
        f"'{name}', int(array_contains(named, '{name}')), string({name})"
        for name in columns
    )
    settings = reaching.selectExpr(
        key, "place", "found", f"stack({len(columns)}, {fields}) AS (field, step, text)"
    )
    closing = settings.filter("step = 1 AND found IS NOT NULL").groupBy(
        key, "field", *exprs("2 * found AS seq")
    )
    edges = union_all(
        [
            settings.selectExpr("*", "2 * place + 1 AS seq"),
            closing.agg(*exprs("-count(*) AS step")),
        ]
    )
    counted = running_by_seq(stage(edges), [key, "field"], around=("sum", "step"))
    nested = stage(
        counted.filter("step >= 0").selectExpr("*", "around + step AS depth")
    )
    shown = running_by_seq(
        nested,
        [key, "field", "depth"],
        inherited=("last", "IF(step = 1, struct(text), NULL)"),
    )

    types = dict(patches.dtypes)
    text = "IF(step = 1, text, inherited.text)"
    values = (
        f"CAST(max(IF(field = '{name}', {text}, NULL)) AS {types[name]}) AS {name}"
        for name in columns
    )
    following = ordered.selectExpr(key, "place - 1 AS place", "event_time AS next_time")
    timed = ordered.select(key, "place", "seq", "event_time").join(
        following, [key, "place"], "left"
    )
    return timed.join(shown.groupBy("place").agg(*exprs(*values)), "place").drop(
        "place"
    )
