"""Entity resolution: match records that refer to the same company or person."""

from pyspark.sql import DataFrame

from smeltery.functions.parsing import parse_known_date
from smeltery.functions.sql import literal, named_columns
from smeltery.functions.text import ascii_lower, extract_digits, normalize_name
from smeltery.operators.cleaning import missing_conditions, drop_incomplete_rows
from smeltery.operators.graph import select_anchor, connected_components
from smeltery.operators.joins import find_hot_keys, lookup, skewed_lookup
from smeltery.operators.matching import find_one_edit_pairs
from smeltery.rules import UNKNOWN
from smeltery.sources.workspace import materialize

MIN_NAME_LENGTH = 5
MIN_PHONE_DIGITS = 7

# Master record columns, each taken from the person's latest record that has a value.
MASTER_COLUMNS = (
    "department_id",
    "position",
    "employment_type",
    "education",
    "salary",
    "performance_score",
    "projects_assigned",
)


def _normalize_client_names(clients_df: DataFrame) -> DataFrame:
    """Return one normalized ``name`` per client ``id``, unless unknown or too short to match."""
    names_df = (
        clients_df.filter(f"company_name != {literal(UNKNOWN)}")
        .groupBy("id")
        .agg(*named_columns(name=normalize_name("min(company_name)")))
    )
    return materialize(
        names_df.filter(f"char_length(name) >= {MIN_NAME_LENGTH}"), "names"
    )


def _assign_clusters(
    ids_df: DataFrame, edges_df: DataFrame, cluster_column: str
) -> DataFrame:
    """Add ``cluster_column`` (the connected component's smallest id) and ``cluster_size`` to ids."""
    components_df = connected_components(edges_df).toDF("id", cluster_column)
    sizes_df = components_df.groupBy(cluster_column).agg(
        *named_columns(cluster_size="count(*)")
    )
    return ids_df.join(
        lookup(components_df, sizes_df, cluster_column, "inner"), "id", "left"
    ).selectExpr(
        "id",
        f"coalesce({cluster_column}, id) AS {cluster_column}",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def find_matching_clients(clients_df: DataFrame) -> DataFrame:
    """Return client id pairs whose names are within edit distance 1, ignoring punctuation and case.

    Matching runs on distinct names, which are joined back to ids at the end. The output is still
    quadratic in the number of ids that share a name; :func:`cluster_clients` avoids this.
    """
    accounts_df = _normalize_client_names(clients_df)
    name_counts_df = accounts_df.groupBy("name").count()
    fuzzy_matches_df = find_one_edit_pairs(name_counts_df.select("name")).selectExpr(
        "*", "1 AS distance"
    )
    exact_matches_df = name_counts_df.filter("count > 1").selectExpr(
        "name AS text_a", "name AS text_b", "0 AS distance"
    )
    left_matches_df = lookup(
        accounts_df.toDF("a", "text_a"),
        fuzzy_matches_df.union(exact_matches_df),
        "text_a",
        "inner",
    )
    # The next join can fan out heavily, so repartition across tasks even if the input is small.
    repartitioned_df = left_matches_df.repartition(
        clients_df.sparkSession.sparkContext.defaultParallelism, "a"
    )
    hot_keys = find_hot_keys(accounts_df, "name")
    pairs_df = lookup(
        repartitioned_df, accounts_df.toDF("b", "text_b"), "text_b", "inner", hot_keys
    )
    return pairs_df.filter("distance = 1 OR a < b").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "distance"
    )


def cluster_clients(clients_df: DataFrame) -> DataFrame:
    """Assign each client id a ``company_id`` shared by all ids whose names match transitively.

    Each id is linked only to its name's anchor id, so the work is linear in the number of accounts.
    """
    accounts_df = _normalize_client_names(clients_df)
    anchors_df = accounts_df.groupBy("name").agg(
        *named_columns(anchor=select_anchor("id"))
    )
    fuzzy_matches_df = find_one_edit_pairs(anchors_df.select("name"))
    for side in ("a", "b"):
        fuzzy_matches_df = lookup(
            fuzzy_matches_df,
            anchors_df.toDF(f"text_{side}", side),
            f"text_{side}",
            "inner",
        )
    exact_matches_df = lookup(accounts_df, anchors_df, "name", "inner").select(
        "id", "anchor"
    )
    return _assign_clusters(
        clients_df.select("id").distinct(),
        exact_matches_df.union(fuzzy_matches_df.select("a", "b")),
        "company_id",
    )


def cluster_employee_ids(raw_employees_df: DataFrame, max_holders: int) -> DataFrame:
    """Assign each employee id a ``person_id``, linking ids transitively by shared email or phone.

    Contacts shared by more than ``max_holders`` ids are ignored as switchboards or team inboxes.
    """
    employees_df = drop_incomplete_rows(raw_employees_df, ["id"])
    # Emails contain an @ and phone numbers only digits, so they cannot collide in one column.
    email_expr = f"""IF(contains(email, '@'), {ascii_lower("trim(email)")}, NULL)"""
    contacts_df = employees_df.selectExpr(
        "id", f"explode(array({email_expr}, {extract_digits('phone')})) AS contact"
    )
    valid_contact_expr = (
        f"contains(contact, '@') OR length(contact) >= {MIN_PHONE_DIGITS}"
    )
    valid_contacts_df = contacts_df.filter(valid_contact_expr).distinct()
    personal_contacts_df = (
        valid_contacts_df.groupBy("contact")
        .agg(*named_columns(holders="count(*)", anchor=select_anchor("id")))
        .filter(f"holders BETWEEN 2 AND {max_holders:d}")
    )
    edges_df = lookup(
        valid_contacts_df, personal_contacts_df, "contact", "inner"
    ).select("id", "anchor")
    return _assign_clusters(employees_df.select("id").distinct(), edges_df, "person_id")


def build_master_records(
    raw_employees_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Merge raw rows with an id into one record per ``person_id`` from :func:`cluster_employee_ids`.

    The hire date is the earliest known one. Every other column takes its value from the most
    recently reviewed row that has one, breaking ties by the greatest value, and is null if no row
    does. Only aggregates are used, so skewed keys are partially aggregated before the shuffle.
    """
    review_date_expr = parse_known_date("last_review_date")
    latest_value_exprs = {
        name: f"(max(struct({review_date_expr}, {name})) FILTER (WHERE NOT {missing_expr})).{name}"
        for name, missing_expr in missing_conditions(
            raw_employees_df, MASTER_COLUMNS
        ).items()
    }
    joined_df = skewed_lookup(
        drop_incomplete_rows(raw_employees_df, ["id"]), clusters_df, "id", "inner"
    )
    return joined_df.groupBy("person_id").agg(
        *named_columns(
            source_ids="count(DISTINCT id)",
            source_rows="count(*)",
            hire_date=f"string(min({parse_known_date('hire_date')}))",
            **latest_value_exprs,
        )
    )
