"""reviewyard: a Spark warehouse for business, user and review feeds.

JSON Lines feeds land as files; they are validated and appended to raw
(bronze) tables with file audit columns, typed into silver tables, shaped
into a gold star schema and summarised by reports. Every stage is a
DataFrame -> DataFrame function built from Spark's own expressions, so the
same code serves batch builds and Structured Streaming refreshes.
"""

from reviewyard.session import configure_session, work_root

__all__ = ["configure_session", "work_root"]
