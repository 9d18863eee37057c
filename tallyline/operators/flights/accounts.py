"""Identity resolution: link booking accounts that belong to the same customer."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graphs import connected_components
from tallyline.operators.joins import lookup
from tallyline.sources.scratch import materialize


def link_accounts(bookings: DataFrame) -> DataFrame:
    """Assign every account to a group of accounts transitively connected by shared passenger emails.

    Each account is linked to the minimum ``user_id`` for each of its emails, which gives the same connected
    components as linking all pairs that share an email. Only ASCII A-Z is lowercased.
    """
    normalised_email = F.translate(
        F.trim("passenger_email"), ascii_uppercase, ascii_lowercase
    )
    account_emails = (
        bookings.select(normalised_email.alias("email"), F.col("user_id").alias("a"))
        .filter("email != ''")
        .distinct()
    )
    edges = lookup(
        account_emails,
        account_emails.groupBy("email").agg(F.min("a").alias("b")),
        "email",
        "inner",
    ).select("a", "b")
    accounts = materialize(
        bookings.groupBy("user_id")
        .count()
        .join(
            connected_components(edges).withColumnRenamed("node", "user_id"),
            "user_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_accounts"),
        F.sum("count").alias("group_bookings"),
    )
    return lookup(accounts, groups, "component", "inner").drop("component", "count")
