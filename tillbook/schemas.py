"""Declared schemas of the source extracts.

Sources are always read with these schemas, never inferred, so a drifting
extract fails loudly instead of changing types under the reports.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_INVOICE = _s(
    ("name", T.StringType()),
    ("customer", T.StringType()),
    ("pos_profile", T.StringType()),
    ("posting_date", T.DateType()),
    ("posting_time", T.StringType()),
    ("docstatus", T.IntegerType()),
    ("is_pos", T.IntegerType()),
    ("is_return", T.IntegerType()),
    ("grand_total", MONEY),
    ("paid_amount", MONEY),
    ("change_amount", MONEY),
    ("remarks", T.StringType()),
    ("modified", T.TimestampNTZType()),
)

INVOICE_PAYMENT = _s(
    ("name", T.StringType()),
    ("parent", T.StringType()),
    ("parenttype", T.StringType()),
    ("parentfield", T.StringType()),
    ("idx", T.IntegerType()),
    ("mode_of_payment", T.StringType()),
    ("amount", MONEY),
)

PAYMENT_ENTRY = _s(
    ("name", T.StringType()),
    ("docstatus", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("mode_of_payment", T.StringType()),
    ("posting_date", T.DateType()),
    ("party_type", T.StringType()),
    ("party", T.StringType()),
    ("paid_amount", MONEY),
    ("reference_no", T.StringType()),
    ("modified", T.TimestampNTZType()),
)

PAYMENT_REFERENCE = _s(
    ("name", T.StringType()),
    ("parent", T.StringType()),
    ("idx", T.IntegerType()),
    ("reference_doctype", T.StringType()),
    ("reference_name", T.StringType()),
    ("allocated_amount", MONEY),
    ("advance_voucher_type", T.StringType()),
    ("advance_voucher_no", T.StringType()),
)

SALES_ORDER = _s(
    ("name", T.StringType()),
    ("customer", T.StringType()),
    ("set_warehouse", T.StringType()),
    ("transaction_date", T.DateType()),
    ("docstatus", T.IntegerType()),
    ("grand_total", MONEY),
)

MODE_OF_PAYMENT = _s(
    ("name", T.StringType()),
    ("type", T.StringType()),
    ("enabled", T.IntegerType()),
)

POS_PROFILE = _s(
    ("name", T.StringType()),
    ("warehouse", T.StringType()),
    ("company", T.StringType()),
    ("disabled", T.IntegerType()),
)

POS_PROFILE_USER = _s(
    ("parent", T.StringType()),
    ("user", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "sales_invoice": SALES_INVOICE,
    "invoice_payment": INVOICE_PAYMENT,
    "payment_entry": PAYMENT_ENTRY,
    "payment_reference": PAYMENT_REFERENCE,
    "sales_order": SALES_ORDER,
    "mode_of_payment": MODE_OF_PAYMENT,
    "pos_profile": POS_PROFILE,
    "pos_profile_user": POS_PROFILE_USER,
}
