"""Posts with similar audiences, from the posts that each visitor viewed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import params
from ..functions.columns import present

TILE = 1024  # posts whose audiences are compared at once


def count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Common visitors of each two posts, and of each post with itself, among the visitors of a batch.

    A batch is a 0/1 matrix of visitors and posts; its product with itself holds all counts. So a
    visitor who viewed very many posts costs no more than any other.
    """
    for batch in batches:
        viewed = batch.column("posts")
        codes = viewed.flatten().dictionary_encode()
        visitor, post = pc.list_parent_indices(viewed).to_numpy(), codes.indices.to_numpy()
        starts = range(0, len(codes.dictionary), TILE)

        def tile(start: int, visitor=visitor, post=post, rows=batch.num_rows) -> np.ndarray:
            out, own = np.zeros((rows, TILE), np.float32), (post >= start) & (post < start + TILE)
            out[visitor[own], post[own] - start] = 1
            return out

        for i in starts:
            left = tile(i).T
            for j in starts:
                common = left @ tile(j)
                a, b = np.nonzero(common)
                yield pa.RecordBatch.from_pydict({
                    "post_code": codes.dictionary.take(pa.array(a + i)), "other": codes.dictionary.take(pa.array(b + j)),
                    "common": pa.array(common[a, b].astype(np.int64))})


def similar_posts(rows: DataFrame, most: int = 10) -> DataFrame:
    """Each post's `most` posts with the most similar audience, best first; ties go to the lesser code.

    rows: detail rows with visitor_id. Similarity is the share of common visitors among those who
    viewed either post; posts without a common visitor are not listed. A visitor's different posts
    gather in one row, and counts are added up before they are shuffled, so what grows with the
    traffic is only the number of visitors. Posts are taken to number thousands, not millions.
    """
    views = rows.filter(F.col("event_name").isin(*params.DETAIL4) & F.col("visitor_id").isNotNull() & present("post_code"))
    visitors = views.groupBy("visitor_id").agg(F.collect_set("post_code").alias("posts")).select("posts")
    counts = visitors.mapInArrow(count_common, "post_code string, other string, common long").groupBy(
        "post_code", "other").agg(F.sum("common").alias("common_visitors")).checkpoint()
    sizes = counts.filter("post_code = other").select("post_code", F.col("common_visitors").alias("_size"))
    pairs = counts.filter("post_code <> other").join(sizes, "post_code").join(sizes.toDF("other", "_other_size"), "other")
    either = F.col("_size") + F.col("_other_size") - F.col("common_visitors")
    best = Window.partitionBy("post_code").orderBy(F.desc("similarity"), "other")
    return pairs.withColumn("similarity", F.col("common_visitors") / either).withColumn("rank", F.row_number().over(best)).filter(
        F.col("rank") <= most).select("post_code", "rank", F.col("other").alias("similar_post_code"), "common_visitors", "similarity")
