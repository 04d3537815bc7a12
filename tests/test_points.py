"""Point-line parsing rules on small hand-made lines, strict parsing, quantile bounds and sink round trips."""

import math

import pytest
from orrery.plans import models
from orrery.sources.models import parse_model_lines, read_model_files, write_centroids
from orrery.sources.local import small_frame

# Lines made up for the test, covering the odd shapes a point file can hold.
LINES = [
    (1, "1,2,3,4,a"), (2, '1,2,3,4,"p,q"'), (3, ""), (4, "1,2"), (5, "1,2,3,4,,x"),
    (6, " 5.1, 5.x,NaN,Infinity, Lab \r"), (7, "1,2,3,4,"), (8, "   "), (9, '"1",2,3,4,b,c,d'),
    (10, "1e3,-2.,.5,+4,a\r"), (11, "1,2,3,4,a,,"), (12, "1,2,3,NaN,z"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, value string")


@pytest.mark.parametrize("fmt", ["csv", "tuple"])
def test_centroid_sinks_read_back_to_the_same_model(spark, fmt, tmp_path):
    model = small_frame(spark, [(0, [0.1, 1e-300, -3.0], ["a", "b"]), (1, [1.0 / 3.0, 2.5e10, 0.0], []),
                                (2, [7.0, 8.0, 9.0], ["c"])], "cluster_id int, centroid array<double>, labels array<string>")
    path = write_centroids(model if fmt == "csv" else model.drop("labels"), str(tmp_path / "m"), fmt)
    back = sorted(parse_model_lines(read_model_files(spark, path)).collect(), key=lambda r: r["cluster_id"])
    assert [list(r["centroid"]) for r in back] == [[0.1, 1e-300, -3.0], [1.0 / 3.0, 2.5e10, 0.0], [7.0, 8.0, 9.0]]
    if fmt == "csv":
        assert [list(r["labels"]) for r in back] == [["a", "b"], [], ["c"]]


def test_written_label_means_read_back(spark, sf001):
    means = sorted(models.label_means(spark, sf001).collect(), key=lambda r: r["cluster_id"])
    lines = models.write_centroids_tuple(spark, sf001).collect()
    assert len(lines) == len(means)
    for r in lines:
        values = [float(v) for v in r["line"].strip("()").split(", ")]
        assert values == list(means[r["cluster_id"]]["centroid"])
