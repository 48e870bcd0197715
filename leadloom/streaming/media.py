"""Post media job as a stream: post-detail lookups applied to posts as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import DEFAULT_AS_OF, schemas
from leadloom.plans.media import MediaRun
from leadloom.plans.store import TableStore
from leadloom.session import scratch_path
from leadloom.streaming.pages import read_stream

LANDED = "landed_post_details"
UPDATES = "media_updates"
UPDATES_DDL = (
    "id BIGINT, post_url STRING, media_type STRING, duration FLOAT, mime_type STRING, thumbnail STRING, "
    "video_url STRING, image_url STRING, enriched BOOLEAN, enriched_time TIMESTAMP_NTZ, epoch BIGINT"
)


def apply_details(store: TableStore, new_rows: DataFrame, epoch: int, as_of: str) -> None:
    """Run the media job over every lookup landed so far against the current posts."""
    if epoch <= store.meta("last_epoch", -1):
        return
    landed = store.read(LANDED, schemas.POST_DETAILS).unionByName(new_rows).checkpoint(eager=True)
    run = MediaRun(store.read("posts"), landed, as_of)
    store.commit(
        replace={"posts": run.next_posts()},
        append={LANDED: new_rows, UPDATES: run.updates.withColumn("epoch", F.lit(epoch).cast("bigint"))},
        meta={"last_epoch": epoch},
    )


def enrich_post_media_stream(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stream the data folder's post-detail lookups; returns every media update written, by epoch."""
    root = scratch_path(spark, "media-stream")
    store = TableStore(spark, f"{root}/store")
    store.seed(data_dir, names=("posts",))
    stream = read_stream(spark, f"{data_dir.rstrip('/')}/post_details.parquet", schemas.POST_DETAILS)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: apply_details(store, df, epoch, as_of))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(UPDATES, UPDATES_DDL)
