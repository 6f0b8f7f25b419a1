"""Group related companies by shared contact details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.functions.keys import clean_company
from regtrail.functions.text import digits_only
from regtrail.operators.graph import connected_components
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import materialize

MIN_PHONE_DIGITS = 8


def find_company_groups(records: DataFrame) -> DataFrame:
    """Return ``company, group_id, group_size``: connected components over shared emails and phones.

    Companies sharing a contact are linked to the smallest company id instead of pairwise, so an
    accountant's address shared by a million companies produces only a million edges.
    """
    email = F.lower(F.trim("correio_eletronico"))
    contacts = F.array(
        F.when(email.contains("@"), email), _normalize_phone(1), _normalize_phone(2)
    )
    company_contacts = materialize(
        records.withColumn("a", clean_company("cnpj_basico"))
        .filter(F.col("a").isNotNull())
        .select("a", F.explode(contacts).alias("contact"))
        .distinct()
    )
    valid_contacts = company_contacts.filter(F.col("contact").isNotNull())
    shared_contacts = (
        valid_contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = spread_join(valid_contacts, shared_contacts, ["contact"], "a").select(
        "a", "b"
    )
    nodes = company_contacts.select(F.col("a").alias("node")).distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", "company")


def _normalize_phone(phone_index: int) -> Column:
    area_code = digits_only(f"ddd_{phone_index}")
    number = digits_only(f"telefone_{phone_index}")
    is_valid = (
        (area_code != "")
        & (F.length(number) >= MIN_PHONE_DIGITS)
        & number.rlike("[1-9]")
    )
    return F.when(is_valid, F.concat_ws(" ", area_code, number))
