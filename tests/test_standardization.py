"""Test label, location and identity standardization. All names and contacts are synthetic."""

from smeltery.plans.standardization import queries
from tests.support import add_extracts, rows


def make_client(id: str, **overrides) -> dict:
    return {"id": id, "account_manager_id": "m", **overrides}


def test_name_matches_are_pairwise_and_clusters_are_transitive(spark, tmp_path):
    names = {
        "a": "Acme, Inc.",
        "b": "ACME INC",
        "c": "Acme Ink",
        "d": "Acme Inks",
        "e": "A-c-m-e",
        "f": "Acme",
    }
    input_dir = add_extracts(
        tmp_path,
        client_accounts=[
            make_client(id, company_name=name) for id, name in names.items()
        ],
    )
    assert rows(queries.client_name_matches(spark, input_dir)) == [
        ("a", "b", 0),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "d", 1),
    ]
    clusters = rows(queries.client_name_clusters(spark, input_dir))
    assert clusters == [*((id, "a", 4) for id in "abcd"), ("e", "e", 1), ("f", "f", 1)]


def test_shared_contacts_link_identities_unless_over_max_holders(spark, tmp_path):
    employees = [
        {"id": "a", "email": " Ada@staff.example"},
        {"id": "b", "email": "ada@staff.example", "phone": "+999 123-4567"},
        {"id": "c", "phone": "9991234567"},
        *({"id": id, "phone": "999 000 0000"} for id in "xyz"),
    ]
    clusters_df = queries.employee_identity_clusters(
        spark, add_extracts(tmp_path, employees=employees), max_holders=2
    )
    assert rows(clusters_df) == [
        *((id, "a", 3) for id in "abc"),
        *((id, id, 1) for id in "xyz"),
    ]
