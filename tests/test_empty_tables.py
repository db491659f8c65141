"""Jobs over a table without rows return no rows, or one row that counts none."""

import pyarrow.parquet as pq
import pytest

from spindle.plans import mail, models, points


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("baskets", "mail_messages", "labeled_points"):
        pq.write_table(pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(), folder / f"{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    models.assign_clusters, models.nb_gaussian_fit, models.nb_gaussian_stream, models.pca_project, models.pca_reconstruct,
    points.column_cosine_sampled, mail.spam_words,
], ids=lambda job: job.__name__)
def test_no_rows_from_an_empty_table(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
