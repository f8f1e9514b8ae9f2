"""Standard parameters of the nightly and ad hoc jobs."""

import datetime as dt

# Day the nightly run scores (the last day of the log) and its publish stamp.
AS_OF = dt.date(2026, 7, 29)
RUN_TIME = 1785000000000

RATING_DAYS = 90          # decayed-rating window (as_of - 90, as_of]
ACTIVE_DAYS = 30          # activity gate window
POPULARITY_START = AS_OF - dt.timedelta(days=90)   # 91 days, inclusive
LIST_LENGTH = 20          # personal list length
CONTENT_K = 10            # nearest products per visitor and platform
TOP_K = 10                # model top-k reports

BASKET_START = dt.date(2026, 4, 1)
BASKET_END = AS_OF

REPORT_START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
REPORT_END = dt.datetime(2026, 7, 29, tzinfo=dt.timezone.utc)

SEED = 42
