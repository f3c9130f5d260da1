"""Identity extraction from ``identityMap``.

``identityMap`` maps a namespace (``ECID`` for a visitor, ``CRMID`` for a customer,
``Email`` for an email hash) to an ordered list of identities.  The reports read element
0 of a namespace, primary or not.  ``F.get`` returns NULL for a missing element instead
of raising under ANSI mode, and a missing map key also gives NULL, so dirty rows (NULL
map, missing key, empty list, NULL id) all fall out as a NULL identity.  Keys compare
exactly: ``ecid`` is not ``ECID``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespaces that identify a visitor, a customer and an email address.
VISITOR = "ECID"
CUSTOMER = "CRMID"
EMAIL = "Email"
STITCHED_NAMESPACES = (VISITOR, CUSTOMER, EMAIL)


def first_identity(namespace: str, field: str = "id", map_col: str = "identityMap") -> Column:
    """``field`` of element 0 of ``identityMap[namespace]``; NULL when anything is missing."""
    return F.get(F.col(map_col).getItem(namespace), 0).getField(field)


def ecid() -> Column:
    """The visitor id of an event or profile row."""
    return first_identity(VISITOR)


def crmid() -> Column:
    return first_identity(CUSTOMER)


def email_hash() -> Column:
    return first_identity(EMAIL)


def filter_identified(df, column: str = "ecid"):
    """Keep rows whose extracted identity is present."""
    return df.where(F.col(column).isNotNull())
