"""A synthetic comment dataset small enough to compute the expected reports by hand."""

from tests.builders import at


def _make_comment_rows(*rows: tuple) -> list[dict]:
    return [
        {
            "subreddit": community,
            "id": comment_id,
            "author": author,
            "created_utc": at(timestamp),
            "body": body,
        }
        for community, comment_id, author, timestamp, body in rows
    ]


COMMENTS = _make_comment_rows(
    ("news", "a1", "alice", "2017-01-01 00:10:00", "the CIA report"),
    ("news", "a2", "alice", "2017-01-02 09:59:59", "the cia and fbi agree"),
    ("news", "a2", "alice", "2017-01-02 09:59:59", "the cia and fbi agree"),
    ("news", "a3", "Bob", "2017-01-02 23:30:00", "cia at the start"),
    ("news", "a4", "None", "2017-01-04 12:00:00", "ask the fbi now"),
    ("news", "a5", "Bob", "2017-12-29 08:00:00", "late cia story"),
    ("Tech", "b1", "alice", "2017-01-02 09:00:00", "a cia tool"),
    ("tech", "b2", "alice", "2009-06-01 05:00:00", "old cia post"),
)
HISTORY = _make_comment_rows(
    ("news", "a1", "alice", "2017-01-01 00:10:00", None),
    ("pics", "h1", "alice", "2017-01-06 23:00:00", None),
    ("pics", "h2", "alice", "2017-01-06 23:59:59", None),
    ("news", "a3", "Bob", "2017-01-02 23:30:00", None),
)
REGISTRY = [{"subreddit": name} for name in ("news", "NEWS", "tech", None)]
