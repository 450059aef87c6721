"""The Enrich job's bookkeeping on a small made-up landing directory."""

import os

from made_files import write

from tidyflow.operators.ordering import with_position
from tidyflow.plans import ingest
from tidyflow.sources import items


def landing(root):
    write(f"{root}/a.csv", "id,name,value\n1,x,1.0\n2,y,2.0\n")
    write(f"{root}/b.csv", "id,name,value\n3,z,oops\n")
    write(f"{root}/c.csv", "id,name,value\n4,w,4.0\n")
    write(f"{root}/notes.txt", "not a csv\n")
    return root


def test_ledger_and_numbering_with_bad_middle_file(spark, workdir):
    ledger = ingest.file_ledger(spark, landing(workdir), max_bad_rows=0)
    got = {r.source_file: (r.n_rows, r.n_bad, r.ok) for r in ledger.collect()}
    assert got == {"a.csv": (2, 0, True), "b.csv": (1, 1, False), "c.csv": (1, 0, True)}
    nums = {r.source_file: r.batch_num for r in ingest.batch_numbering(ledger).collect()}
    assert nums == {"a.csv": 0, "b.csv": None, "c.csv": 1}


def test_with_position_matches_sorted_order(spark):
    names = [f"f{i:04d}" for i in range(500)][::-1]
    df = spark.createDataFrame([(n,) for n in names], "source_file string").repartition(7)
    got = {r.source_file: r.position for r in with_position(df, ["source_file"]).collect()}
    assert got == {n: i for i, n in enumerate(sorted(names))}


def test_isolate_unreadable_files(spark, workdir):
    root = landing(f"{workdir}/in")
    with open(f"{root}/broken.csv", "wb") as f:
        f.write(b"id,name,value\n1,\xff\xfe,2\n")  # made-up bytes that are not UTF-8
    got = {r.source_file: (r.readable, r.error is None) for r in ingest.isolate_unreadable_files(spark, root).collect()}
    assert got == {"a.csv": (True, True), "b.csv": (True, True), "broken.csv": (False, False), "c.csv": (True, True)}


def test_ledger_log_keeps_the_last_outcome(spark, workdir):
    root, log = landing(f"{workdir}/in"), f"{workdir}/log"
    ingest.append_ledger(spark, ingest.file_ledger(spark, root, 0), log)
    write(f"{root}/b.csv", "id,name,value\n3,z,1\n4,z,1\n")
    os.remove(f"{root}/c.csv")
    ingest.append_ledger(spark, ingest.file_ledger(spark, root, 0), log)
    got = {r.source_file: (r.n_rows, r.n_bad, r.ok) for r in ingest.current_ledger(spark, log).collect()}
    assert got == {"a.csv": (2, 0, True), "b.csv": (2, 0, True), "c.csv": (1, 0, True)}


def test_item_rows_are_never_broadcast_for_the_shortness_of_their_file_list(spark, workdir):
    write(f"{workdir}/a.csv", "id,name,value\n1,x,2\n")
    rows = items.read_landed_items(spark, workdir)
    plan = spark.range(10**12).selectExpr("cast(id as string) id").join(rows, "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
