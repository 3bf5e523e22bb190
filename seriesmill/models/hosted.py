"""A client for language models served through a chat-completions HTTP API."""

import json
import time
from functools import partial
from urllib.request import Request

from seriesmill import web
from seriesmill.models.base import TextModel


def hosted_model(
    url: str,
    name: str,
    api_key: str,
    *,
    timeout: float = 60,
    concurrency: int = 4,
    tasks: int = 8,
    attempts: int = web.ATTEMPTS,
    exchange: web.Exchange | None = None,
) -> TextModel:
    """Create a client for model ``name`` at ``url``. The API key is sent as a header and redacted from all responses.

    At most ``tasks`` times ``concurrency`` calls are in flight, each on a persistent connection. If the service is
    busy, a call is attempted up to ``attempts`` times.
    """
    api_key, exchange = (
        web.validate_api_key(api_key, "The hosted model"),
        exchange or web.Client(),
    )
    headers = {"Authorization": f"Bearer {api_key}", "Content-Type": "application/json"}

    def complete(prompt: str) -> str | None:
        payload = json.dumps(
            {"model": name, "messages": [{"role": "user", "content": prompt}]}
        )
        request = Request(url, payload.encode(), headers)
        send_request = partial(
            web.exchange_in_confidence, exchange, request, timeout, api_key
        )
        http_status, body = web.retry_with_backoff(send_request, attempts, time.sleep)
        if not 200 <= http_status <= 299:
            raise RuntimeError(f"{http_status} {body}")
        choices = json.loads(body).get("choices")
        return choices[0]["message"].get("content") if choices else None

    return TextModel(name, lambda: complete, concurrency, tasks)
