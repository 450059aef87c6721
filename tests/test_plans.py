"""Physical plans: the Clean job shuffles once and never calls into Python."""

from made_files import write

from tidyflow.plans import clean


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_job_has_one_exchange_and_no_python(spark, workdir):
    # Made-up dirty rows.
    write(f"{workdir}/d.csv", "driver_id,name,age\n1, Ann ,30 yrs\n1,ann,30 yrs\n2,Bo,na\n")
    result = clean.clean_csv(spark, workdir)
    plan = executed(result.rows)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "BatchEval" not in plan
    assert result.rows.count() == 2
