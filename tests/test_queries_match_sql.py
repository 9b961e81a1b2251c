"""Every job over the shared tables equals its reference SQL run by DuckDB."""

import pytest

from table_checks import assert_same, duck, tables_dir
from tablesynth.plans import exposure, lines, population, profiles, retail, sales, spatial

CASES = [
    (retail.uniform_int_column, retail.DRAW_INT_SQL),
    (retail.uniform_decimal_column, retail.DRAW_AMOUNT_SQL),
    (retail.choice_column, retail.DRAW_CHOICE_SQL),
    (retail.letters_column, retail.DRAW_NAME_SQL),
    (retail.purchases_bernoulli_sample, retail.PURCHASES_SAMPLE_SQL),
    (retail.draw_rows_query, retail.CUSTOMER_DRAWS_SQL),
    (retail.assign_foreign_key_query, retail.PURCHASES_DRAWN_CUSTOMER_SQL),
    (lines.distinct_infected_ids, lines.INFECTED_IDS_SQL),
    (retail.customers_sample_flag, retail.CUSTOMERS_SAMPLE_FLAGGED_SQL),
    (retail.sampled_customer_purchases, retail.SAMPLED_CUSTOMERS_PURCHASES_SQL),
    (retail.fk_fanout_profile, retail.CUSTOMER_FANOUT_SQL),
    (retail.id_range_query, retail.CUSTOMER_ROW_IDS_SQL),
    (population.read_people_delimited, population.PARSED_PEOPLE_SQL),
    (lines.write_lines_query, lines.PEOPLE_LINE_VALUES_SQL),
    (population.write_people_delimited, population.RENDERED_PEOPLE_SQL),
    (retail.write_customers_csv, retail.CUSTOMERS_CSV_RECORDS_SQL),
    (lines.key_lines_query, lines.PEOPLE_KEYED_LINES_SQL),
    (retail.render_records_query, retail.RENDERED_CUSTOMERS_SQL),
    (population.people_lines_ingest, population.CLEAN_PEOPLE_SQL),
    (population.infected_lines_ingest, population.INFECTED_REPORTS_SQL),
    (lines.people_infected_flag, lines.PEOPLE_FLAGGED_SQL),
    (lines.infected_count_report, lines.INFECTED_ID_COUNT_SQL),
    (population.people_file_generate, population.GENERATED_PEOPLE_SQL),
    (population.population_build, population.POPULATION_FLAGGED_SQL),
    (lines.infected_people_extract, lines.INFECTED_PEOPLE_SQL),
    (lines.uninfected_people_extract, lines.UNINFECTED_PEOPLE_SQL),
    (lines.infected_strangers, lines.STRANGER_REPORTS_SQL),
    (lines.flag_reconcile, lines.RECONCILE_COUNTS_SQL),
    (retail.customers_file_generate, retail.GENERATED_CUSTOMERS_SQL),
    (retail.purchases_file_generate, retail.GENERATED_PURCHASES_SQL),
    (retail.retail_build, retail.RETAIL_BUILD_SQL),
    (retail.customers_ingest, retail.CLEAN_CUSTOMERS_SQL),
    (retail.purchases_ingest, retail.CLEAN_PURCHASES_SQL),
    (retail.purchases_orphan_check, retail.ORPHAN_PURCHASES_SQL),
    (retail.customers_without_purchases, retail.CUSTOMERS_WITHOUT_PURCHASES_SQL),
    (retail.purchases_known_customer_flag, retail.PURCHASES_KNOWN_CUSTOMER_SQL),
    (retail.customers_purchase_flag, retail.CUSTOMERS_HAS_PURCHASE_SQL),
    (retail.purchases_reassign_orphans, retail.PURCHASES_REPAIRED_SQL),
    (retail.write_purchases_csv, retail.PURCHASES_CSV_RECORDS_SQL),
    (profiles.people_grid_density, profiles.GRID_DENSITY_SQL),
    (profiles.infected_contacts, profiles.CONTACTS_SQL),
    (profiles.infected_reports_by_day, profiles.REPORTS_BY_DAY_SQL),
    (profiles.purchases_per_country, profiles.PURCHASES_PER_COUNTRY_SQL),
    (profiles.customer_spend_profile, profiles.SPEND_PROFILE_SQL),
    (exposure.infected_clusters, exposure.CLUSTERS_SQL),
    (exposure.exposure_notices, exposure.NOTICES_SQL),
    (exposure.contact_tracing, exposure.TRACING_SQL),
    (lines.people_file_sorted, lines.SORTED_PEOPLE_SQL),
    (retail.purchases_file_sorted, retail.SORTED_PURCHASES_SQL),
    (sales.customer_abc_classes, sales.ABC_CLASSES_SQL),
    (sales.customers_drawn_by_salary, sales.SALARY_DRAWS_SQL),
    (sales.purchases_spread_evenly, sales.SPREAD_PURCHASES_SQL),
    (spatial.nearest_infected, spatial.NEAREST_SQL),
    (spatial.people_adaptive_cells, spatial.ADAPTIVE_CELLS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data, job, sql):
    folder = tables_dir(data)
    assert_same(job(spark, folder), duck(folder), sql)
