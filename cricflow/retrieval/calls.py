"""Call a slow service that may fail or hang, from inside a task."""

import logging
import sys
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle

# Tasks receive these functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With this many abandoned calls still hanging, the service counts as down.
MAX_HUNG_CALLS = 32


def call_concurrently(
    service: Callable, requests: Sequence, at_once: int, timeout: float
) -> list:
    """The service's reply to each request, or None where it failed or ran out of time.

    A call cannot be interrupted, so it runs in a thread of its own that can be left behind.
    """
    log = logging.getLogger("cricflow")
    free_threads = threading.Semaphore(at_once + MAX_HUNG_CALLS)

    def attempt(request, replies: list) -> None:
        try:
            replies.append(service(request))
        except Exception as error:
            log.warning("A call failed: %r", error)
        finally:
            free_threads.release()

    def call(request):
        replies = []
        if free_threads.acquire(blocking=False):
            thread = threading.Thread(
                target=attempt, args=(request, replies), daemon=True
            )
            thread.start()
            thread.join(timeout)
            if thread.is_alive():
                log.warning("A call got no reply within %s seconds", timeout)
        return replies[0] if replies else None

    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(call, requests))
