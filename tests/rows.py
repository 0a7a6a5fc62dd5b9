"""Builders of small hand-made inputs for the unit tests."""

from __future__ import annotations

import datetime as dt
import json

from pagewatch.model import LOG_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(*, dt_=None, domain=None, page_id=None, title=None, user_id=None, user_text=None, bot=None,
          namespace=0, uri=None, event_id=None, **extra) -> bytes:
    """A page-creation event as the feed would publish it (values made up
    for the test)."""
    body = {
        "meta": {"id": event_id, "dt": dt_, "domain": domain, "uri": uri},
        "page_id": page_id, "page_title": title, "page_namespace": namespace,
        "performer": {"user_id": user_id, "user_text": user_text, "user_is_bot": bot},
    }
    body.update(extra)
    return json.dumps(body, ensure_ascii=False).encode("utf-8")


def log_frame(spark, records):
    """records: (partition, offset, log time text, value bytes or None)."""
    rows = [(p, o, ts(t), None, v, "page-create", 0) for p, o, t, v in records]
    return spark.createDataFrame(rows, LOG_SCHEMA)
