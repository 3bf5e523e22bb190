"""Tests for the HTTP client, using a mock socket."""

import io
import pickle
import socket
import time
from unittest.mock import Mock
from urllib.request import Request

import pytest

from seriesmill import web

REQUEST = Request("http://source.invalid/series")


@pytest.fixture
def connection(monkeypatch) -> Mock:
    mock_socket = Mock()
    monkeypatch.setattr(socket, "create_connection", Mock(return_value=mock_socket))
    monkeypatch.setattr(web, "getproxies", dict)
    return mock_socket


@pytest.mark.parametrize("http_status", [200, 302, 404, 503])
def test_returns_status_and_body_without_following_redirects(connection, http_status):
    response = f"HTTP/1.1 {http_status} Reason\r\nLocation: http://elsewhere.invalid/\r\nContent-Length: 5\r\n\r\ncafé"
    connection.makefile.return_value = io.BytesIO(response.encode())

    assert web.Client()(REQUEST, 5) == (http_status, "café")
    assert connection.sendall.call_count == 1


def test_timeout_applies_to_entire_request(connection):
    connection.sendall.side_effect = lambda data: time.sleep(3)
    start_time = time.monotonic()
    with pytest.raises(TimeoutError, match="no reply within 0.2 s"):
        web.Client()(REQUEST, 0.2)
    assert time.monotonic() - start_time < 2


def make_ok_response() -> io.BytesIO:
    return io.BytesIO(b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok")


def test_reuses_connection_and_reconnects_after_close(connection):
    connection.makefile.side_effect = [
        make_ok_response(),
        make_ok_response(),
        make_ok_response(),
        io.BytesIO(),
        make_ok_response(),
    ]
    client = pickle.loads(pickle.dumps(web.Client()))

    assert [client(REQUEST, 5) for _ in range(3)] == [(200, "ok")] * 3
    assert socket.create_connection.call_count == 1
    assert client(REQUEST, 5) == (200, "ok")
    assert socket.create_connection.call_count == 2


def test_uses_proxy_from_environment(connection, monkeypatch):
    # The proxy credentials are dummy values.
    monkeypatch.setattr(
        web, "getproxies", lambda: {"http": "http://made:up@proxy.invalid:81"}
    )
    connection.makefile.return_value = make_ok_response()
    web.Client()(REQUEST, 5)

    assert socket.create_connection.call_args.args[0] == ("proxy.invalid", 81)
    (raw_request,) = connection.sendall.call_args.args
    assert (
        raw_request.startswith(b"GET http://source.invalid/series ")
        and b"Proxy-Authorization: Basic" in raw_request
    )


@pytest.mark.parametrize(
    ("statuses", "waits"), [([500], []), ([429, 200], [1]), ([503, 429, 503], [1, 2])]
)
def test_retries_only_when_rate_limited_or_unavailable(statuses, waits):
    actual_waits = []
    response = web.retry_with_backoff(
        Mock(side_effect=[(status, "") for status in statuses]), 3, actual_waits.append
    )
    assert (response[0], actual_waits) == (statuses[-1], waits)


@pytest.mark.parametrize("key", ["made\nup", "made\0up", "madé up", "made\\up"])
def test_rejects_unredactable_api_key_without_leaking_it(key):
    with pytest.raises(ValueError, match="API key") as exc_info:
        web.validate_api_key(key, "The source")
    assert "mad" not in str(exc_info.value)
