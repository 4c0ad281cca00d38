"""Product photos as model inputs, their matching details, and box annotations read back from XML."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from loom.operators.pixels import keypoints, mutual_matches, resized, smoothed
from loom.plans.images import (detection_dataset_job, fetches, first_fetches, grey_levels, product_box,
                               valid_images, validity)
from loom.session import output_dir

BOX_ELEMENTS = ("size/width", "size/height", "size/depth", "object/bndbox/xmin", "object/bndbox/ymin",
                "object/bndbox/xmax", "object/bndbox/ymax")
ROWS_AT_ONCE = 64


def _model_inputs(size: int):
    def make(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a in range(0, len(frame), ROWS_AT_ONCE):
                part = frame.iloc[a:a + ROWS_AT_ONCE]
                made = []
                for h, w, c, raw in zip(part["height"], part["width"], part["channels"], part["pixels"]):
                    image = np.frombuffer(raw, np.uint8).reshape(int(h), int(w), int(c))
                    made.append(np.rint(smoothed(resized(image, size))).astype(np.uint8).tobytes())
                yield part[["row_pos", "product_id", "channels"]].assign(pixels=made)

    return make


def photo_model_inputs(spark: SparkSession, root: str, size: int = 256) -> DataFrame:
    """Every valid photo resized to ``size`` pixels a side and smoothed, row by row, channels last."""
    photos = valid_images(spark, root).select("row_pos", "product_id", "height", "width", "channels", "pixels")
    return photos.mapInPandas(_model_inputs(size), "row_pos long, product_id long, channels int, pixels binary")


def _keypoints(height: pd.Series, width: pd.Series, channels: pd.Series, pixels: pd.Series) -> pd.DataFrame:
    found = [keypoints(grey_levels(raw, int(c)).reshape(int(h), int(w)))
             for h, w, c, raw in zip(height, width, channels, pixels)]
    return pd.DataFrame({"places": [list(at) for at, _ in found], "descriptors": [list(d) for _, d in found]})


def _matches(first_at: pd.Series, first: pd.Series, at: pd.Series, own: pd.Series) -> pd.Series:
    out = []
    for a, da, b, db in zip(first_at, first, at, own):
        i, j, like = mutual_matches(*(np.array(list(d), np.float32) if len(d) else np.zeros((0, 1), np.float32)
                                      for d in (da, db)))
        out.append([(*map(int, a[p]), *map(int, b[q]), v) for p, q, v in zip(i, j, like.tolist())])
    return pd.Series(out)


def match_photos(photos: DataFrame) -> DataFrame:
    """Details that the photos of a product share with its first photo.

    ``photos`` are valid images with row_pos and product_id.  Each photo meets
    only the first of its product, so the work grows with the photos however many
    one product has.  One row per pair of corners that are each other's most
    alike: product_id, first_pos, row_pos, places in both photos, likeness.
    """
    corners = F.pandas_udf(_keypoints, "places array<array<int>>, descriptors array<array<float>>")
    matches = F.pandas_udf(_matches, "array<struct<first_y:int,first_x:int,y:int,x:int,likeness:double>>")
    found = photos.select("product_id", "row_pos", corners(
        "height", "width", "channels", "pixels").alias("found")).select("product_id", "row_pos", "found.*")
    heads = photos.groupBy("product_id").agg(F.min("row_pos").alias("row_pos"), F.count("*").alias("n"))
    first = found.join(heads.where("n > 1").drop("n"), ["product_id", "row_pos"]).select(
        "product_id", F.col("row_pos").alias("first_pos"), F.col("places").alias("first_places"),
        F.col("descriptors").alias("first_descriptors"))
    pairs = found.join(first, "product_id").where("row_pos <> first_pos")
    return pairs.select("product_id", "first_pos", "row_pos", F.inline(matches(
        "first_places", "first_descriptors", "places", "descriptors")))


def photo_keypoint_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matching corners between the first and every later photo of each product."""
    return match_photos(valid_images(spark, root))


def write_annotations(boxes: DataFrame, path: str) -> None:
    """One XML record per photo with its size and object box; null values are left out."""
    (boxes.select("product_id", F.struct("width", "height", "depth").alias("size"),
                  F.struct(F.col("label").alias("name"), F.struct("xmin", "ymin", "xmax", "ymax").alias("bndbox"))
                  .alias("object"))
     .write.format("xml").option("rowTag", "annotation").option("rootTag", "annotations").save(path))


def read_annotations(spark: SparkSession, path: str) -> DataFrame:
    """XML box records as stored: product_id, size, object, and ``broken`` with records that do not parse."""
    schema = ("product_id string, size struct<width:string,height:string,depth:string>, "
              "object struct<name:string,bndbox:struct<xmin:string,ymin:string,xmax:string,ymax:string>>, "
              "broken string")
    return (spark.read.format("xml").schema(schema).option("rowTag", "annotation")
            .option("columnNameOfCorruptRecord", "broken").load(path))


def annotation_elements(records: DataFrame) -> DataFrame:
    """(product_id, path, value): one row per record and element, null where it is absent."""
    def at(path: str) -> Column:
        return F.struct(F.lit(path).alias("path"), F.col(path.replace("/", ".")).alias("value"))

    return records.select(F.expr("try_cast(product_id AS long)").alias("product_id"),
                          F.inline(F.array(*[at(p) for p in BOX_ELEMENTS])))


def annotation_readback(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the detection training set's boxes as XML and read their elements back from the files.

    Records that cannot be read are written below ``out``.
    """
    out = out or output_dir(spark, "annotation_readback")
    write_annotations(detection_dataset_job(spark, root, out=f"{out}/dataset"), f"{out}/xml")
    records = read_annotations(spark, f"{out}/xml")
    good = F.col("broken").isNull() & F.expr("try_cast(product_id AS long) is not null")
    records.where(~good).write.parquet(f"{out}/unreadable")
    return annotation_elements(records.where(good))


@F.pandas_udf(BinaryType())
def _cut(width: pd.Series, channels: pd.Series, pixels: pd.Series, xmin: pd.Series, ymin: pd.Series,
         xmax: pd.Series, ymax: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(p, np.uint8).reshape(-1, w, c)[b:d, a:z].tobytes() for w, c, p, a, b, z, d
                      in zip(width, channels, pixels, xmin, ymin, xmax, ymax)], dtype=object)


def crop_boxes(photos: DataFrame) -> DataFrame:
    """Adds ``crop``, the pixels with xmin <= x < xmax and ymin <= y < ymax, row by row; empty for empty boxes."""
    return photos.withColumn("crop", _cut("width", "channels", "pixels", "xmin", "ymin", "xmax", "ymax"))


def photo_box_crops(spark: SparkSession, root: str) -> DataFrame:
    """The pixels inside the annotated box of each product's kept photo; broken photos are left out."""
    kept = validity(first_fetches(fetches(spark, root).where("status = 'ok'"))).where("valid")
    return crop_boxes(kept.select("*", *product_box())).select(
        "product_id", (F.col("ymax") - F.col("ymin")).alias("height"),
        (F.col("xmax") - F.col("xmin")).alias("width"), "channels", F.col("crop").alias("pixels"))
