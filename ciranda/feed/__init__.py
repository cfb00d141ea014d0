"""Apply all pending change feed writes in ``seq`` order, so that each sees the effects of all earlier ones.

Writes are grouped into phases. No phase depends on a later one, so each processes the whole feed in one batch:

1. ``identities``: deletions and key changes determine which student a key refers to at each point in the feed;
2. updates and registrations, which depend only on the resolved identities;
3. ``seats``: requests, waitlist entries and closures, which also depend on ages and on each other;
4. ``spending``: corrections and deletions of transfers, which are independent of the other phases.
"""

import sys

from pyspark import cloudpickle

# Pickle the sequential replay code by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
