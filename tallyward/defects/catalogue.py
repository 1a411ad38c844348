"""Standard defect definitions: silent data errors known to occur in CRM exports."""

from __future__ import annotations

from tallyward.defects.injection import (
    Defect,
    negated,
    removed,
    replace_with,
    shouted_and_padded,
    swap_values,
    upper_cased,
)
from tallyward.functions.domain import FOREIGN_CURRENCY, HOME_CURRENCY

# Values to inject. The missing client ID does not follow the ID format, so it cannot collide with a real client.
INVALID_POSTAL_CODES = ("98101", "V8P", "", "N/A")
FUTURE_BIRTH_DATE = "2031-04-02"
MISSING_CLIENT_ID = "C-MISSING"

EMAIL_NULL = Defect(
    "client_email_null", 18, "email", removed, caught_by="client_email_present"
)
NAME_FORMATTING = Defect("client_name_formatting", 25, "last_name", shouted_and_padded)
POSTAL_INVALID = Defect(
    "client_postal_invalid",
    14,
    "postal_code",
    replace_with(*INVALID_POSTAL_CODES),
    caught_by="client_postal_code_valid",
)
BIRTH_DATE_IN_FUTURE = Defect(
    "client_dob_future",
    7,
    "date_of_birth",
    replace_with(FUTURE_BIRTH_DATE),
    caught_by="client_dob_not_future",
)
DUPLICATE_CLIENT = Defect(
    "client_duplicate_id",
    12,
    "first_name",
    upper_cased,
    on_copy=True,
    caught_by="client_id_unique",
)
CURRENCY_SWAP = Defect(
    "holding_currency_mismatch",
    22,
    "currency",
    swap_values(HOME_CURRENCY, FOREIGN_CURRENCY),
    caught_by="holding_currency_consistent",
)
NEGATIVE_QUANTITY = Defect(
    "holding_negative_quantity",
    9,
    "quantity",
    negated,
    caught_by="holding_quantity_positive",
)

CLIENT_DEFECTS = (
    EMAIL_NULL,
    NAME_FORMATTING,
    POSTAL_INVALID,
    BIRTH_DATE_IN_FUTURE,
    DUPLICATE_CLIENT,
)


def orphan_client_defect(missing_client_id: str = MISSING_CLIENT_ID) -> Defect:
    replace_client_id = replace_with(missing_client_id)
    return Defect(
        "holding_orphan_client",
        15,
        "client_id",
        replace_client_id,
        caught_by="holding_client_fk",
    )


def holding_defects(missing_client_id: str = MISSING_CLIENT_ID) -> tuple[Defect, ...]:
    return (CURRENCY_SWAP, orphan_client_defect(missing_client_id), NEGATIVE_QUANTITY)


# Maps each defect to the check expected to detect it. Staging cleans up padded names, so that defect has no check.
CHECK_FOR_DEFECT = {
    defect.name: defect.caught_by
    for defect in (*CLIENT_DEFECTS, *holding_defects())
    if defect.caught_by
}
