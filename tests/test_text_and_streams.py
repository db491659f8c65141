"""Text files in every supported layout, and mail filtered as a stream."""

import pytest
from helpers import rows_of

from spindle.plans import mail
from spindle.sources import text
from spindle.sources.text_points import read_text_points
from spindle.sources.text_vectors import read_text_vectors


def written(tmp_path, *lines):
    (tmp_path / "part").write_text("\n".join(lines) + "\n")
    return str(tmp_path / "part")


@pytest.mark.parametrize("layout,valid,malformed", [
    ("comma", ["1.0,2 -3.5", "-1,0 1e3"], ["1.0,2", "1.0,2 ", ",2 3", "1.0,2 NaN", "1.0", "", "1,2 3 4", "x,1 2"]),
    ("pipe", ["1.0|2,-3.5", "-1|0,1e3"], ["1.0|2", "1.0|2,", "|2,3", "1e999|2,3"]),
    ("tab", ["2\t-3.5\t1.0", "0\t1e3\t-1"], ["2\t1.0", "2\t\t1.0", "2\t3\t", ""]),
    ("libsvm", ["1.0 1:2 2:-3.5", "-1 2:1e3"], ["1 3:1", "1 1:", "1 1:1 1:2", " 1:1", "1 0:1", "1 1:1  2:2", "1 a:1"]),
])
def test_text_points_keep_valid_lines_and_set_others_aside(spark, tmp_path, layout, valid, malformed):
    clean, quarantine = read_text_points(spark, written(tmp_path, *valid, *malformed), layout, width=2)
    assert rows_of(clean.select("label", "features")) == [(-1.0, (0.0, 1000.0)), (1.0, (2.0, -3.5))]
    assert sorted(r.line for r in quarantine.collect()) == sorted(malformed)
    assert quarantine.filter("reason IS NULL").isEmpty()


@pytest.mark.parametrize("layout", ["comma", "pipe", "tab", "libsvm"])
def test_text_points_parse_a_line_once(spark, tmp_path, layout):
    for table in read_text_points(spark, written(tmp_path, "1"), layout):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("transform(split(") + plan.count("transform(slice(split(") <= 1


def test_plain_readers(spark, tmp_path):
    path = written(tmp_path, "1 2\t3", "", "4 5 6")
    assert [r.value for r in text.read_lines(spark, path).collect()] == ["1 2\t3", "", "4 5 6"]
    assert text.read_lines(spark, path, whole_file=True).count() == 1
    assert rows_of(text.read_vectors(spark, path).select("features")) == [((1.0, 2.0, 3.0),), ((4.0, 5.0, 6.0),)]


def test_labelled_readers(spark, tmp_path):
    assert rows_of(text.read_label_first(spark, written(tmp_path, "1,2 3"))) == [(1.0, (2.0, 3.0))]
    assert rows_of(text.read_label_last(spark, written(tmp_path, "2 3 A"))) == [((2.0, 3.0), "A")]
    row = text.read_libsvm(spark, written(tmp_path, "1 2:3"), num_features=3).first()
    assert row.label == 1.0 and row.features.toArray().tolist() == [0.0, 3.0, 0.0]


def test_stream_filter_agrees_with_the_batch_evaluation(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    got = mail.mail_stream_filter(spark, small_dir, state)
    labels = mail.mail_corpus_ingest(spark, small_dir)
    batch = mail.nb_mail_train_eval(spark, small_dir).first()
    joined = got.join(labels, "message_id")
    assert joined.count() == got.count() == batch.n_test
    assert joined.filter("prediction = label").count() == batch.n_correct
    # A second run finds nothing new and repeats nothing.
    assert rows_of(mail.mail_stream_filter(spark, small_dir, state)) == rows_of(got)


@pytest.mark.parametrize("layout, valid, malformed", [
    ("space", ["1 2", "NaN -3e1"], ["", "1  2", "1", "1 2 3", "1 null", "1 x", "1 1e999", "nan 1"]),
    ("tab", ["1\t2"], ["1 2", "1\t"]),
    ("pair", ["1,2"], ["NaN,1", "1", "1,2,3", ",1", ""]),
])
def test_text_vectors_keep_valid_lines_and_set_others_aside(spark, tmp_path, layout, valid, malformed):
    clean, quarantine = read_text_vectors(spark, written(tmp_path, *valid, *malformed), layout, width=2)
    assert clean.count() == len(valid)
    assert sorted(r.line for r in quarantine.collect()) == sorted(malformed)
    assert quarantine.filter("reason IS NULL").count() == 0
