"""Every fixed guarded question equals the same question written as DuckDB SQL."""

import pytest

from tests.oracle import assert_same
from veil.plans import payroll as P
from veil.plans import shared as S

ROUNDED = {"gap": 1e-4, "gap_pct": 1e-2, "effect_size": 1e-3}

CASES = [
    (P.count_by_department, P.COUNT_BY_DEPARTMENT_SQL, False),
    (P.avg_salary_by_level, P.AVG_SALARY_BY_LEVEL_SQL, False),
    (P.sum_bonus_by_region, P.SUM_BONUS_BY_REGION_SQL, False),
    (P.median_salary_by_department, P.MEDIAN_SALARY_BY_DEPARTMENT_SQL, False),
    (P.lower_quartile_bonus_by_region, P.LOWER_QUARTILE_BONUS_BY_REGION_SQL, False),
    (P.upper_quartile_bonus_by_region, P.UPPER_QUARTILE_BONUS_BY_REGION_SQL, False),
    (P.stddev_rating_by_department, P.STDDEV_RATING_BY_DEPARTMENT_SQL, False),
    (P.min_tenure_by_level, P.MIN_TENURE_BY_LEVEL_SQL, False),
    (P.max_tenure_by_level, P.MAX_TENURE_BY_LEVEL_SQL, False),
    (P.avg_bonus_by_level_region_department, P.AVG_BONUS_BY_LEVEL_REGION_DEPARTMENT_SQL, True),
    (P.ungrouped_avg_salary_filtered, P.UNGROUPED_AVG_SALARY_FILTERED_SQL, False),
    (P.avg_salary_mixed_filters, P.AVG_SALARY_MIXED_FILTERS_SQL, False),
    (P.lowest_median_bonus_top3, P.LOWEST_MEDIAN_BONUS_TOP3_SQL, True),
    (P.count_by_level_group_asc, P.COUNT_BY_LEVEL_GROUP_ASC_SQL, True),
    (P.count_by_four_keys_capped, P.COUNT_BY_FOUR_KEYS_CAPPED_SQL, True),
    (P.group_values_department, P.GROUP_VALUES_DEPARTMENT_SQL, True),
    (P.salary_histogram, P.SALARY_HISTOGRAM_SQL, False),
    (P.salary_histogram_by_level, P.SALARY_HISTOGRAM_BY_LEVEL_SQL, False),
    (P.rating_histogram_filtered, P.RATING_HISTOGRAM_FILTERED_SQL, False),
    (P.correlate_tenure_salary, P.CORRELATE_TENURE_SALARY_SQL, False),
    (P.correlate_tenure_salary_by_department, P.CORRELATE_TENURE_SALARY_BY_DEPARTMENT_SQL, False),
    (P.pay_gap_by_gender, P.PAY_GAP_BY_GENDER_SQL, False),
    (P.pay_gap_by_gender_within_level, P.PAY_GAP_BY_GENDER_WITHIN_LEVEL_SQL, False),
    (S.orders_median_totalprice_by_priority, S.ORDERS_MEDIAN_TOTALPRICE_BY_PRIORITY_SQL, False),
    (S.orders_totalprice_histogram, S.ORDERS_TOTALPRICE_HISTOGRAM_SQL, False),
    (S.lineitem_quantity_price_correlation, S.LINEITEM_QUANTITY_PRICE_CORRELATION_SQL, False),
    (S.orders_compare_status_within_priority, S.ORDERS_COMPARE_STATUS_WITHIN_PRIORITY_SQL, False),
    (S.events_avg_value_by_type_distinct_users, S.EVENTS_AVG_VALUE_BY_TYPE_DISTINCT_USERS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, fn, sql, ordered, tables):
    folder = request.getfixturevalue(tables)
    assert_same(fn(spark, folder), folder, sql, ordered=ordered, last_unit=ROUNDED)
