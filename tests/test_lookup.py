"""A missing label fails the job whichever columns are read."""

import pytest

from tallyframe.operators.lookup import attach_labels


def test_missing_label_fails_even_if_labels_are_not_read(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    names = spark.createDataFrame([(1, "one")], "id long, name string")
    with pytest.raises(Exception, match="no label row"):
        attach_labels(rows, names, "id", ["name"]).select("id").collect()
    assert attach_labels(rows, names, "id", ["name"], on_missing="null").count() == 2
