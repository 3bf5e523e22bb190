"""HTTP exchanges with a deadline, shared by the remote source and the hosted model."""

import threading
import time
from base64 import b64encode
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPConnection, HTTPSConnection
from urllib.parse import quote_plus, unquote, urlsplit
from urllib.request import Request, getproxies, proxy_bypass

from seriesmill.functions.text import MASK

Exchange = Callable[[Request, float], tuple[int, str]]

# The statuses with which a service asks to be called again later.
BUSY = (429, 503)
ATTEMPTS = 3

_CONNECTIONS = {"http": HTTPConnection, "https": HTTPSConnection}


def validate_api_key(key: str | None, owner: str) -> str:
    """The key without surrounding white space. One that an error message would escape, and so unmask, is refused."""
    key = (key or "").strip()
    if not key:
        raise ValueError(f"{owner} needs an API key")
    if not (key.isascii() and key.isprintable()) or set(key) & set("\\\"'"):
        raise ValueError(
            f"{owner} has an API key with control characters, quotes, backslashes or non-ASCII text"
        )
    return key


class Client:
    """An :data:`Exchange` that keeps a connection open for each thread that uses it. Every task gets its own copy."""

    def __init__(self):
        self._of_thread = threading.local()

    def __reduce__(self):
        return type(self), ()

    def __call__(self, request: Request, timeout: float) -> tuple[int, str]:
        """The status and body of the reply, whatever the status, within ``timeout`` seconds.

        A socket's timeout applies to each read, not to their sum, so the exchange runs in the connection's own
        thread, and both are left behind when the time is up.
        """
        lines = vars(self._of_thread)
        origin = f"{request.type}://{request.host}"
        line = lines.pop(origin, None) or _Connection(request, timeout)
        try:
            reply = line.worker.submit(
                line.send, request, time.monotonic() + timeout
            ).result(timeout)
        except TimeoutError:
            raise TimeoutError(f"no reply within {timeout:g} s") from None
        lines[origin] = line
        return reply


def exchange_in_confidence(
    send: Exchange, request: Request, timeout: float, key: str
) -> tuple[int, str]:
    """Run an exchange and mask ``key`` in whatever comes back, be it a body or an exception."""

    def masked(text: str) -> str:
        return text.replace(key, MASK).replace(quote_plus(key), MASK)

    try:
        http_status, body = send(request, timeout)
    except Exception as error:
        raise ConnectionError(masked(str(error) or type(error).__name__)) from None
    return http_status, masked(body)


def retry_with_backoff(
    call: Callable[[], tuple[int, str]], attempts: int, sleep: Callable[[float], None]
) -> tuple[int, str]:
    """Make a call up to ``attempts`` times while the service is busy, waiting 1, 2, 4, ... seconds in between."""
    for attempt in range(attempts - 1):
        if (reply := call())[0] not in BUSY:
            return reply
        sleep(2.0**attempt)
    return call()


class _Connection:
    """One connection, through the environment's proxy if there is one.

    Redirects are not followed, since they would hand the credential to another address.
    """

    def __init__(self, request: Request, timeout: float):
        if request.type not in _CONNECTIONS:
            raise ValueError(f"unknown address type {request.type}")
        self.worker = ThreadPoolExecutor(1)
        self._forwarding = None
        address = None if proxy_bypass(request.host) else getproxies().get(request.type)
        if not address:
            self._connection = _CONNECTIONS[request.type](request.host, timeout=timeout)
            return
        login, _, proxy = urlsplit(
            address if "//" in address else f"//{address}"
        ).netloc.rpartition("@")
        headers = (
            {
                "Proxy-Authorization": f"Basic {b64encode(unquote(login).encode()).decode()}"
            }
            if login
            else {}
        )
        self._connection = _CONNECTIONS[request.type](proxy, timeout=timeout)
        if request.type == "https":
            self._connection.set_tunnel(request.host, headers=headers)
        else:
            self._forwarding = headers

    def send(self, request: Request, deadline: float) -> tuple[int, str]:
        was_open = self._connection.sock is not None
        try:
            reply = self._start(request)
        except ConnectionError:
            if not was_open:
                raise
            # The other side may close an idle connection at any time.
            self._connection.close()
            reply = self._start(request)
        with reply:
            body = bytearray()
            while chunk := reply.read1():
                if time.monotonic() > deadline:
                    raise TimeoutError
                body += chunk
            return reply.status, body.decode("utf-8", errors="replace")

    def _start(self, request: Request):
        target = request.selector if self._forwarding is None else request.full_url
        headers = dict(request.header_items()) | (self._forwarding or {})
        self._connection.request(request.get_method(), target, request.data, headers)
        return self._connection.getresponse()
