"""Query name -> library function, for tests that run every query."""

from tallyloom.plans import analytics, checks, dashboard, gold, history, models, refresh
from tallyloom.streaming import orders as stream_orders

MODULES = (gold, dashboard, analytics, history, checks, refresh, models, stream_orders)


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
