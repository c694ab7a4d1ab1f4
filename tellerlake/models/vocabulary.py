"""The bank's controlled vocabularies and placeholders, in lower case."""

from datetime import date

GENDERS = ("male", "female")
CHANNELS = ("call", "email", "chat")

SETTLED = "settled"
PENDING = "pending"
FAILED = "failed"
PAYABLE_STATUSES = (SETTLED, PENDING)

CREDIT_CARD = "credit card"

# Sentinel value that source systems use for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)
