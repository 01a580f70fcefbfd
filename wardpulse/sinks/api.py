"""Senders for ``deliver``: an HTTP client for the incident API and a dry-run stub."""

import http.client
import json
import threading
from urllib.parse import urlsplit, urlunsplit

from wardpulse.functions.payload import CLOSED

JSON_HEADERS = {"Content-Type": "application/json", "Accept": "application/json"}


class HttpSender:
    """POSTs request bodies to ``url`` over one persistent connection per thread."""

    def __init__(self, url: str, timeout_seconds: float = 10.0):
        self._url = urlsplit(url)
        if self._url.scheme not in ("http", "https") or not self._url.hostname:
            raise ValueError(f"Not an HTTP address: {url!r}")
        self._timeout_seconds = timeout_seconds
        self._connections = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_connections": {}}

    def __call__(self, body: str) -> tuple[int, str]:
        thread_id = threading.get_ident()
        if thread_id not in self._connections:
            is_https = self._url.scheme == "https"
            conn_cls = (
                http.client.HTTPSConnection if is_https else http.client.HTTPConnection
            )
            self._connections[thread_id] = conn_cls(
                self._url.netloc, timeout=self._timeout_seconds
            )
        target = urlunsplit(("", "", self._url.path or "/", self._url.query, ""))
        try:
            self._connections[thread_id].request(
                "POST", target, body.encode(), JSON_HEADERS
            )
            response = self._connections[thread_id].getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            self._connections.pop(thread_id).close()
            raise


def dry_run(body: str) -> int | tuple[int, str]:
    """Simulate the API response without making a network call.

    Raises ``ValueError`` if the event has no position. Returns 422 if the category or street is
    empty, 200 for a closed event and 201 otherwise.
    """
    event = json.loads(body)
    if event["lat"] == 0 and event["lon"] == 0:
        raise ValueError("the event has no position")
    if not event["category"] or not event["street"]:
        return 422, "category and street must not be empty"
    return 200 if event["status"] == CLOSED else 201
