import json
import os

from pyspark.sql import functions as F

from test_bugs import WORKED, exports
from tracklift.operators.bugs import accepted, convert_bugs
from tracklift.operators.issues import assemble_issues
from tracklift.sources.exports import parse_bug_xml, read_bug_export_files, scan_bug_exports


def issues_of(spark, docs, settings):
    return assemble_issues(accepted(convert_bugs(parse_bug_xml(scan_bug_exports(exports(spark, docs))), settings)),
                           settings)


def test_read_export_files(spark, scratch_dir):
    folder = f"{scratch_dir}/xml"
    os.makedirs(folder)
    written = WORKED.replace("<bug_id>101", "<bug_id>7")
    for name in ("7.xml", "8.xml.part"):
        with open(f"{folder}/{name}", "w") as f:
            f.write(written.replace("Like bug", "Like\u0000 bug"))
    raw = read_bug_export_files(spark, folder)
    rows = raw.collect()
    assert [(r.file_id, r.file_name) for r in rows] == [(7, "7.xml")]
    assert "\u0000" not in rows[0].xml and rows[0].xml.startswith("<bugzilla")
    assert raw.select(F.length("xml")).first()[0] == len(written)


def test_runs_on_different_inputs_stay_apart(spark, data_dir):
    from tracklift import jobs

    large = jobs.build_import_outbox(spark, f"{data_dir}/sf0.01")
    small = jobs.build_import_outbox(spark, f"{data_dir}/sf0.001")
    n = small.count()
    assert 0 < n < large.count()
    assert jobs.write_issue_documents(spark, f"{data_dir}/sf0.001").count() == n
    assert jobs.build_import_outbox(spark, f"{data_dir}/sf0.001", last=5).where("seq > 5").count() == 0
