"""Small hand-built inputs with the declared schemas.

All identities, pages and URLs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from eventlens import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def ids(*values, primary_first=True):
    """An identity list: the first id primary unless told otherwise."""
    return [(v, (i == 0) == primary_first) for i, v in enumerate(values)]


def event(
    _id="e1",
    when="2024-01-30 12:00:00",
    event_type="web.webpagedetails.pageViews",
    identity="v1",
    page=None,
    referrer=None,
    country="US",
    device="desktop",
    agent="agent",
    channel="web",
    event_name=None,
    medium=None,
    source="src",
    campaign="cmp",
    content="cnt",
    acp_year=None,
    marketing=True,
):
    """One event row.  ``identity`` is a visitor id string, a full map, or None for a NULL map."""
    if isinstance(identity, str):
        identity = {"ECID": ids(identity)}
    stamp = ts(when) if isinstance(when, str) else when
    year = acp_year if acp_year is not None else (stamp.year if stamp else 2024)
    mk = (source, medium, campaign, content) if marketing else None
    return (
        _id, stamp, event_type, identity,
        ((referrer,), (page,)), ((country,),), (device,), ((agent,),), (channel,),
        (event_name, mk), year,
    )


def registration(_id, when, visitor="v1", medium=None, referrer=None, **kw):
    return event(_id, when, "web.formFilledOut", visitor, referrer=referrer, event_name="user_registration",
                 medium=medium, **kw)


def events_df(spark, rows):
    return spark.createDataFrame(rows, schema=schemas.EXPERIENCE_EVENTS)


def profile(identity, first="Ann", last="Lee", country="US"):
    return (identity, ((first, last),), (country,), (ts("2023-01-01 00:00:00"), ts("2023-06-01 00:00:00")))


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, schema=schemas.PROFILE_SNAPSHOT)
