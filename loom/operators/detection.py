"""Mean average precision of detected boxes against annotated boxes.

Matching is VOC style: within one image and class, detections are taken by
descending score; each is a true positive when its best-overlapping
annotation box reaches the IoU threshold and was not claimed by a
higher-scored detection.  An image's boxes are one small group (cogrouped
detections and annotations), so matching never leaves the image.  Average
precision per class is the area under the precision envelope (all recall
points), from running counts over the detections in score order
(:mod:`loom.operators.ordering`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.ordering import global_cumsum, global_position
from loom.session import cut_lineage

BOX = ["xmin", "ymin", "xmax", "ymax"]


def box_iou(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """IoU matrix of boxes a (n x 4) and b (m x 4) given as xmin, ymin, xmax, ymax."""
    ix = np.maximum(0.0, np.minimum(a[:, None, 2], b[None, :, 2]) -
                    np.maximum(a[:, None, 0], b[None, :, 0]))
    iy = np.maximum(0.0, np.minimum(a[:, None, 3], b[None, :, 3]) -
                    np.maximum(a[:, None, 1], b[None, :, 1]))
    inter = ix * iy
    area_a = (a[:, 2] - a[:, 0]) * (a[:, 3] - a[:, 1])
    area_b = (b[:, 2] - b[:, 0]) * (b[:, 3] - b[:, 1])
    union = area_a[:, None] + area_b[None, :] - inter
    return np.divide(inter, union, out=np.zeros_like(inter), where=union > 0)


def _match(threshold: float):
    def run(key, det: pd.DataFrame, gt: pd.DataFrame) -> pd.DataFrame:
        if det.empty:
            return pd.DataFrame({"det_id": pd.Series(dtype="int64"),
                                 "tp": pd.Series(dtype="int32")})
        det = det.sort_values(["score", "det_id"], ascending=[False, True])
        tp = np.zeros(len(det), dtype=np.int32)
        if not gt.empty:
            iou = box_iou(det[BOX].to_numpy(dtype=float), gt[BOX].to_numpy(dtype=float))
            taken = np.zeros(len(gt), dtype=bool)
            for i in range(len(det)):
                j = int(np.argmax(iou[i]))
                if iou[i, j] >= threshold and not taken[j]:
                    taken[j] = True
                    tp[i] = 1
        return pd.DataFrame({"det_id": det["det_id"].to_numpy(), "tp": tp})
    return run


def mean_average_precision(truth: DataFrame, detections: DataFrame,
                           threshold: float = 0.5) -> DataFrame:
    """Average precision per class and their mean over classes with annotations.

    ``truth``: (image_id, label, xmin, ymin, xmax, ymax); ``detections``:
    (image_id, label, score, xmin, ymin, xmax, ymax).  Returns (label,
    annotations, detections, ap, map); map repeats on every row.
    """
    # Every ordering repeats its input's expressions once per bucket bound, so each
    # starts from stored rows; otherwise the plan outgrows the driver.
    det = global_position(cut_lineage(detections), ["image_id", "label", F.col("score").desc(), *BOX],
                          name="det_id")
    # Fresh column identities: both inputs may come from one table.
    det = det.select(F.col("image_id").alias("image_id"), F.col("label").alias("label"),
                     F.col("score").alias("score"),
                     *[F.col(c).cast("double").alias(c) for c in BOX], "det_id")
    det = cut_lineage(det)
    gt = truth.select(F.col("image_id").alias("image_id"), F.col("label").alias("label"),
                      *[F.col(c).cast("double").alias(c) for c in BOX])
    flags = det.groupBy("image_id", "label").cogroup(gt.groupBy("image_id", "label")) \
               .applyInPandas(_match(threshold), "det_id long, tp int")
    scored = cut_lineage(det.select("det_id", "label", "score").join(flags, "det_id"))
    run = global_cumsum(scored.withColumn("one", F.lit(1)),
                        [F.col("score").desc(), "det_id"], ["tp", "one"], keys=["label"])
    run = cut_lineage(run.withColumn("precision", F.col("tp_cum") / F.col("one_cum")))
    env = global_cumsum(run, [F.col("score").asc(), F.col("det_id").desc()], ["precision"],
                        keys=["label"], suffix="_env", how="max")
    npos = gt.groupBy("label").agg(F.count("*").alias("annotations"))
    ndet = det.groupBy("label").agg(F.count("*").alias("detections"))
    area = env.filter(F.col("tp") == 1).groupBy("label").agg(
        F.sum("precision_env").alias("_s"))
    per = (npos.join(ndet, "label", "left").join(area, "label", "left")
               .select("label", "annotations",
                       F.coalesce("detections", F.lit(0)).alias("detections"),
                       (F.coalesce("_s", F.lit(0.0)) / F.col("annotations")).alias("ap")))
    per = cut_lineage(per)
    mean = per.agg(F.avg("ap")).first()[0]
    return per.withColumn("map", F.lit(mean).cast("double"))
