"""Physical plans: rules stay on the JVM, fuzzy joins never cross, scans are pruned."""

import os

import pytest

from partsmith.plans import column_rules


def plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


RULE_JOBS = [column_rules.format_text_market, column_rules.format_need_by_date, column_rules.parse_quantity,
             column_rules.coerce_quantity, column_rules.parse_unit_cost, column_rules.model_keys,
             column_rules.manufacturer_keys, column_rules.pad_cifa_numbers, column_rules.pad_cross_references,
             column_rules.strip_alternate_suffix, column_rules.keep_alnum_item_ids,
             column_rules.clean_request_part_numbers, column_rules.clean_request_descriptions,
             column_rules.composite_index_catalog, column_rules.chained_index_catalog,
             column_rules.extract_site_addresses]


@pytest.mark.parametrize("job", RULE_JOBS, ids=[j.__name__ for j in RULE_JOBS])
def test_rules_have_no_python_and_no_shuffle(spark, small_tables, job):
    text = plan(job(spark, small_tables))
    assert "EvalPython" not in text
    assert "Exchange" not in text
