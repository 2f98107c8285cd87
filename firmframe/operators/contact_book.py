"""Build company contact lists and group companies by shared emails and phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from firmframe.functions.contacts import uniform_email, uniform_phone
from firmframe.operators.graph import find_connected_components
from firmframe.operators.joins import salted_join
from firmframe.sources.workspace import materialize

# A contact shared by more companies than this indicates a footer or an advert, not common ownership.
BOILERPLATE_THRESHOLD = 20


def build_contact_list(companies: DataFrame) -> DataFrame:
    """Return the normalized email and phone number of companies that have at least one of them."""
    contacts = _normalize_contacts(companies).select(
        "pib", "naziv", "grad", "email", "phone"
    )
    return contacts.dropna(how="all", subset=["email", "phone"])


def shared_contacts(
    records: DataFrame, boilerplate_above: int = BOILERPLATE_THRESHOLD
) -> DataFrame:
    """Find emails and phone numbers shared by two or more companies, including in historical records."""
    return _aggregate_shared_contacts(_count_company_contacts(records)).select(
        "key.*",
        "n_companies",
        "n_rows",
        "first_pib",
        (col("n_companies") > boilerplate_above).alias("boilerplate"),
    )


def group_companies_by_contact(
    records: DataFrame, boilerplate_above: int = BOILERPLATE_THRESHOLD
) -> DataFrame:
    """Assign each company to its connected component in the graph of shared contacts.

    Companies that share a contact are each linked to the one with the lowest ``pib``. This yields the
    same components without generating an edge for every pair.
    """
    company_contacts = materialize(_count_company_contacts(records))
    shared_contacts = _aggregate_shared_contacts(company_contacts).filter(
        col("n_companies") <= boilerplate_above
    )
    edges = salted_join(
        company_contacts,
        shared_contacts.select("key", "first_pib"),
        "key",
        spread_by=["pib"],
    )
    components = find_connected_components(
        edges.select("pib", "first_pib").toDF("source", "target")
    )

    # The root of each component (its lowest pib) has no row of its own, so add it back.
    component_sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    members = salted_join(
        components, component_sizes, "root", spread_by=["node"]
    ).unionByName(component_sizes.withColumn("node", col("root")))
    companies = records.select("pib").distinct()
    return companies.join(
        members.withColumnRenamed("node", "pib"), "pib", "left"
    ).select(
        "pib",
        coalesce("root", "pib").alias("group_pib"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _normalize_contacts(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"email": uniform_email(records.email), "phone": uniform_phone(records.telefon)}
    )


def _count_company_contacts(records: DataFrame) -> DataFrame:
    """Count records per contact and company."""
    return (
        _normalize_contacts(records)
        .unpivot("pib", ["email", "phone"], "kind", "contact")
        .dropna(subset="contact")
        .groupBy("kind", "contact", "pib")
        .count()
        .select(struct("kind", "contact").alias("key"), "pib", "count")
    )


def _aggregate_shared_contacts(company_contacts: DataFrame) -> DataFrame:
    return (
        company_contacts.groupBy("key")
        .agg(
            count("*").alias("n_companies"),
            F.sum("count").alias("n_rows"),
            F.min("pib").alias("first_pib"),
        )
        .filter(col("n_companies") > 1)
    )
