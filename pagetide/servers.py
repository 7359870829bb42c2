"""Supported file server types and their request-handling rules."""

from dataclasses import dataclass

from pagetide.operators.pages import SITE_PREFIX

# Countries under export restrictions. A request is rejected only on an exact match.
BANNED_COUNTRIES = (
    "North Korea",
    "Iran",
    "Cuba",
    "Myanmar",
    "Iraq",
    "Libya",
    "Sudan",
    "Zimbabwe",
    "Syria",
)


@dataclass(frozen=True)
class ServerConfig:
    """A server's request-handling and logging rules. Create variants with ``dataclasses.replace``.

    Attributes:
        banned_countries: ``X-country`` header values that are rejected.
        prefix: the object store prefix that files are served from.
        health_paths: health check paths, answered immediately even for a banned country.
        banned_status: the HTTP status code returned for a banned country.
        serverless: whether it runs as a serverless function, which decodes URLs, accepts a ``file``
            query parameter, serves only text, includes the file name in alerts and logs every
            event as an error.
        reported_address: the column used as the remote address in alerts and audit events.
        tags: the backend attributes (``zone``, ``pod``) added to the server's records.
    """

    banned_countries: tuple[str, ...] = BANNED_COUNTRIES
    prefix: str = SITE_PREFIX
    health_paths: tuple[str, ...] = ()
    banned_status: int = 403
    serverless: bool = False
    reported_address: str = "peer_addr"
    tags: tuple[str, ...] = ()


STANDARD_SERVER = ServerConfig()
LOGGING_SERVER = ServerConfig(reported_address="client_ip")
FUNCTION_SERVER = ServerConfig(banned_status=400, serverless=True)
BALANCED_SERVER = ServerConfig(health_paths=("/health",), tags=("zone",))
CLUSTER_SERVER = ServerConfig(health_paths=("/health", "/healthz"), tags=("pod",))

SERVERS = {
    "standard": STANDARD_SERVER,
    "logging": LOGGING_SERVER,
    "function": FUNCTION_SERVER,
    "balanced": BALANCED_SERVER,
    "cluster": CLUSTER_SERVER,
}
