"""Human-readable labels for the codes reported by taxi meters."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, as_column

# Meter vendor and payment type codes, as defined in the public taxi trip record schema.
VENDORS = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
PAYMENT_TYPES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
}

CARD, CASH, UNKNOWN_PAYMENT = 1, 2, 5
METERED_FARE, FLAT_FARE = 1, 2


def vendor_name(code: ColumnOrName = "vendor_id") -> Column:
    """Map a vendor code to its name, defaulting to 'Unknown'."""
    return _map_code_to_label(as_column(code), VENDORS, "Unknown")


def payment_type_name(code: ColumnOrName = "payment_type") -> Column:
    """Map a payment type code to its name. Null and unrecognized codes map to 'Other'."""
    return _map_code_to_label(as_column(code), PAYMENT_TYPES, "Other")


def _map_code_to_label(code: Column, labels: Mapping[int, str], default: str) -> Column:
    matches = (
        F.when(code == known_code, label) for known_code, label in labels.items()
    )
    return F.coalesce(*matches, F.lit(default))
