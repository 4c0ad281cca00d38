"""Model inputs, matching corners and XML boxes of small images."""

import glob

import numpy as np
import pytest

from loom.operators.pixels import keypoints, mutual_matches, resized, smoothed
from loom.plans import photo_features


def plain_input(image, size):
    """Resize and smooth pixel by pixel."""
    h, w, c = image.shape
    big = np.zeros((size, size, c))
    for i in range(size):
        for j in range(size):
            y, x = (min(max((k + 0.5) * n / size - 0.5, 0), n - 1) for k, n in ((i, h), (j, w)))
            a, b = int(y), int(x)
            p, q = min(a + 1, h - 1), min(b + 1, w - 1)
            big[i, j] = ((1 - y + a) * ((1 - x + b) * image[a, b] + (x - b) * image[a, q])
                         + (y - a) * ((1 - x + b) * image[p, b] + (x - b) * image[p, q]))
    out, weight = np.zeros_like(big), np.array([1, 4, 6, 4, 1]) / 16

    def mirror(k):
        return -k if k < 0 else 2 * size - 2 - k if k >= size else k

    for i in range(size):
        for j in range(size):
            out[i, j] = sum(weight[u] * weight[v] * big[mirror(i + u - 2), mirror(j + v - 2)]
                            for u in range(5) for v in range(5))
    return out


@pytest.mark.parametrize("shape", [(7, 5, 3), (40, 23, 1), (1, 1, 3), (16, 16, 1)])
def test_inputs_match_plain_version(shape):
    image = np.random.default_rng(1).integers(0, 256, shape, np.uint8)
    assert np.abs(smoothed(resized(image, 16)) - plain_input(image, 16)).max() < 0.01


def test_photo_inputs_have_fixed_size(spark, root):
    got = photo_features.photo_model_inputs(spark, root).limit(20).collect()
    assert all(len(r["pixels"]) == 256 * 256 * r["channels"] for r in got)


def blocks_image(seed, size=60):
    draw = np.random.default_rng(seed)
    return np.kron(draw.integers(0, 256, (size // 3, size // 3)), np.ones((3, 3))).astype(np.uint8)


def test_shifted_copy_matches_at_the_shift():
    image = blocks_image(3)
    at, own = keypoints(image[:50, :50])
    to, other = keypoints((image[4:54, 7:57] * 0.5 + 20).astype(np.uint8))
    i, j, like = mutual_matches(own, other)
    assert len(i) > 10 and like.min() >= 0.9
    assert (np.abs(at[i] - to[j] - [4, 7]).max(1) <= 1).mean() > 0.9


def test_flat_and_tiny_images_have_no_corners():
    assert len(keypoints(np.full((30, 30), 9))[0]) == len(keypoints(np.zeros((3, 40)))[0]) == 0


def test_photos_match_within_products_only(spark):
    one, other = blocks_image(4), blocks_image(5)
    images = [(0, 1, one), (1, 2, one), (2, 1, np.roll(one, 6, 0)), (3, 1, other), (4, 3, one)]
    rows = [(pos, product, 60, 60, 1, image.tobytes()) for pos, product, image in images]
    photos = spark.createDataFrame(
        rows, "row_pos long, product_id long, height int, width int, channels int, pixels binary")
    got = photo_features.match_photos(photos).collect()
    assert {(r["product_id"], r["first_pos"]) for r in got} == {(1, 0)}
    same = [r for r in got if r["row_pos"] == 2]
    assert len(same) > 10 and len(same) > 3 * sum(r["row_pos"] == 3 for r in got)
    assert sum(r["y"] - r["first_y"] == 6 and r["x"] == r["first_x"] for r in same) > 0.8 * len(same)


def test_annotations_are_read_from_the_files(spark, tmp_path):
    boxes = spark.createDataFrame(
        [(5, "low", 40, 30, 3, 4, 3, 36, 27), (6, "a<b", 10, None, 1, 1, 1, 9, 9)],
        "product_id long, label string, width int, height int, depth int, xmin int, ymin int, xmax int, ymax int")
    path = str(tmp_path / "xml")
    photo_features.write_annotations(boxes.coalesce(1), path)

    def read():
        rows = photo_features.annotation_elements(photo_features.read_annotations(spark, path)).collect()
        return {(r["product_id"], r["path"]): r["value"] for r in rows}

    got = read()
    assert len(got) == 14 and got[5, "object/bndbox/xmax"] == "36" and got[6, "size/height"] is None
    (file,) = glob.glob(f"{path}/part-*")
    with open(file) as f:
        text = f.read()
    with open(file, "w") as f:
        f.write(text.replace("<xmax>36</xmax>", "<xmax>35</xmax>"))
    for crc in glob.glob(f"{path}/.part-*.crc"):
        with open(crc, "wb") as f:
            f.write(b"")
    spark.catalog.clearCache()
    assert read()[5, "object/bndbox/xmax"] == "35"


def test_readback_covers_every_product(spark, root, tmp_path):
    got = photo_features.annotation_readback(spark, root, str(tmp_path / "out"))
    boxes = spark.read.parquet(f"{tmp_path}/out/dataset/boxes").collect()
    rows = {(r["product_id"], r["path"]): r["value"] for r in got.collect()}
    assert len(rows) == 7 * len(boxes)
    for b in boxes:
        for path in photo_features.BOX_ELEMENTS:
            value = b[path.split("/")[-1]]
            assert rows[b["product_id"], path] == (None if value is None else str(value))
    assert spark.read.parquet(f"{tmp_path}/out/unreadable").isEmpty()
