"""Change-data-capture: fold a keyed, sequenced change feed into current rows.

Batch form: for each key the change with the greatest sequence value wins; if
that change is a delete the key is absent, otherwise its own values form the
row.  Arrival order never matters.  The fold is one aggregate with
``max_by`` -- combined map-side, so a key changed millions of times ships one
partial winner per partition -- rather than a sort-based window.

The same function takes a stream of changes, written in complete mode: Spark's
state then keeps the latest change of each key, deletes included, and every
batch yields the whole current table.  A late change older than a key's latest
one -- also than its delete -- changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(changes: DataFrame, keys: list[str], sequence: str) -> DataFrame:
    """The change with the greatest ``sequence`` for each key (all columns kept).

    Changes with a NULL sequence cannot be ordered and never win.
    """
    rest = [c for c in changes.columns if c not in keys]
    win = F.max_by(F.struct(*rest), F.col(sequence)).alias("__w")
    return changes.filter(F.col(sequence).isNotNull()).groupBy(*keys).agg(win).select(*keys, "__w.*")


def apply_changes(
    changes: DataFrame,
    keys: list[str],
    sequence: str,
    delete_when: Column,
    except_columns: list[str],
) -> DataFrame:
    """``APPLY CHANGES INTO ... KEYS (keys) APPLY AS DELETE WHEN ... SEQUENCE BY ...
    COLUMNS * EXCEPT (except_columns)``, over a table or a stream."""
    # The delete flag is computed before folding, so control columns never
    # travel through the shuffle inside the winning struct.
    flagged = changes.withColumn("__deleted", F.coalesce(delete_when, F.lit(False)))
    carried = [c for c in changes.columns if c not in keys and (c not in except_columns or c == sequence)]
    latest = latest_per_key(flagged.select(*keys, *carried, "__deleted"), keys, sequence)
    present = latest.filter(~F.col("__deleted")).drop("__deleted")
    return present.drop(*[c for c in except_columns if c in present.columns])
