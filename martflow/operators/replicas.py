"""Shop tables replayed from the change log: current rows, and every version of a user's profile.

Changes take effect in commit order (``entry_id``, then position in the entry),
whatever order they arrive in.  Copies of an entry change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.changes import SHOP, image_map

USER_TABLE = "user_info"
INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
PROFILE_COLUMNS = ("user_level", "birthday", "gender")


def row_changes(changes: DataFrame, table: str | None = None) -> DataFrame:
    """One row per changed row of the shop's tables, or of one ``table``: its version, kind and both images as maps.

    ``id`` is the row that the change concerns: that of the after-image, or for a deletion of the before-image.
    """
    chosen = changes.where((F.col("database") == SHOP) & (F.col("entry_type") == "ROWDATA")
                           & F.col("event_type").isin(INSERT, UPDATE, DELETE))
    if table:
        chosen = chosen.where(F.col("table_name") == table)
    images = (chosen.select("entry_id", "executed_at", "arrived_at", "table_name", "event_type",
                            F.posexplode("rows").alias("row_index", "row"))
              .select("entry_id", "row_index", "executed_at", "arrived_at", "table_name", "event_type",
                      image_map(F.col("row.before")).alias("before"), image_map(F.col("row.after")).alias("after")))
    return images.withColumn("id", _id(F.when(F.col("event_type") == DELETE, F.col("before")).otherwise(F.col("after"))))


def _id(image: Column) -> Column:
    return F.try_element_at(image, F.lit("id"))


def changes_without_id(changes: DataFrame) -> DataFrame:
    """The changes that concern no row, once each."""
    return row_changes(changes).where("id is null").dropDuplicates(["entry_id", "row_index"])


def row_versions(changes: DataFrame) -> DataFrame:
    """What each change makes of a row: its new image, or a deletion mark.

    Columns: table_name, id, image, deleted, entry_id, row_index, changed_at.  An
    update that gives a row another id also deletes the row of the old id.
    """
    old = _id(F.col("before"))
    gone = F.col("event_type") == DELETE
    now = F.struct("id", F.when(~gone, F.col("after")).alias("image"), gone.alias("deleted"))
    moved = F.when((F.col("event_type") == UPDATE) & (old != F.col("id")),
                   F.struct(old.alias("id"), F.lit(None).cast("map<string,string>").alias("image"), F.lit(True).alias("deleted")))
    return (row_changes(changes).where("id is not null")
            .select("table_name", "entry_id", "row_index", F.col("executed_at").alias("changed_at"),
                    F.inline(F.array_compact(F.array(now, moved))))
            .select("table_name", "id", "image", "deleted", "entry_id", "row_index", "changed_at"))


def current_rows(versions: DataFrame) -> DataFrame:
    """The rows that exist after all ``versions``: the last one of each row, unless it is a deletion."""
    last = F.max_by(F.struct("image", "deleted", "entry_id", "changed_at"), F.struct("entry_id", "row_index"))
    return (versions.groupBy("table_name", "id").agg(last.alias("last")).where(~F.col("last.deleted"))
            .select("table_name", "id", "last.image", "last.entry_id", "last.changed_at"))


def profile_versions(changes: DataFrame) -> DataFrame:
    """Every version of each user's profile with the time from which and until which it held.

    Each after-image starts a version and the user's next change ends it.  What a
    user's first change replaced is a version too, with no known beginning.
    """
    def profile(image: str) -> Column:
        return F.struct(*[F.try_element_at(F.col(image), F.lit(c)).alias(c) for c in PROFILE_COLUMNS])

    changed = (row_changes(changes, USER_TABLE).where("id is not null")
               .select(F.col("id").alias("user_id"), "entry_id", "row_index", "executed_at",
                       F.when(F.col("event_type") != DELETE, profile("after")).alias("after"),
                       F.when(F.col("before").isNotNull(), profile("before")).alias("before")).distinct())
    in_order = Window.partitionBy("user_id").orderBy("entry_id", "row_index")
    first = F.row_number().over(in_order) == 1
    unknown = F.lit(None).cast("timestamp")
    spans = F.array_compact(F.array(
        F.when(F.col("first") & F.col("before").isNotNull(),
               F.struct(F.col("before").alias("p"), unknown.alias("valid_from"), F.col("executed_at").alias("valid_to"))),
        F.when(F.col("after").isNotNull(),
               F.struct(F.col("after").alias("p"), F.col("executed_at").alias("valid_from"), F.col("next").alias("valid_to")))))
    return (changed.withColumn("first", first).withColumn("next", F.lead("executed_at").over(in_order))
            .select("user_id", "entry_id", "row_index", F.posexplode(spans).alias("part", "span"))
            .withColumn("version", F.row_number().over(Window.partitionBy("user_id").orderBy("entry_id", "row_index", "part")))
            .select("user_id", "version", "span.p.*", "span.valid_from", "span.valid_to"))
