"""In-memory reference implementations for Spark jobs whose logic cannot be expressed in SQL."""

import hashlib
import json
import re
from urllib.parse import parse_qsl, unquote

import numpy as np

Graph = dict[str, list[str]]


def build_site_graph(bodies: dict[str, str | None]) -> Graph:
    return {
        name.rpartition("/")[2]: re.findall(r'<a HREF="(\d+\.html)"', body or "")
        for name, body in sorted(bodies.items())
        if name.startswith("site/") and name.endswith(".html")
    }


def build_adjacency_matrix(graph: Graph) -> np.ndarray:
    """Return a matrix of link counts from each source page (row) to each target page (column)."""
    page_index = {page: i for i, page in enumerate(graph)}
    matrix = np.zeros((len(graph), len(graph)))
    for page, targets in graph.items():
        np.add.at(
            matrix[page_index[page]],
            [page_index[t] for t in targets if t in page_index],
            1,
        )
    return matrix


def pagerank(
    graph: Graph, damping=0.85, threshold=0.005
) -> tuple[dict[str, float], list[tuple]]:
    if not graph:
        return {}, []
    matrix = build_adjacency_matrix(graph)
    matrix /= matrix.sum(axis=1, keepdims=True).clip(1)
    vectors = [np.full(len(graph), 1 / len(graph))]
    trace = []
    while not trace or trace[-1][2] >= threshold:
        vectors.append((1 - damping) * vectors[0] + damping * vectors[-1] @ matrix)
        relative_change = (
            np.linalg.norm(vectors[-1] - vectors[-2], 1) / vectors[-2].sum()
        )
        trace.append((len(trace) + 1, float(vectors[-1].sum()), float(relative_change)))
    return dict(zip(graph, vectors[-1].tolist(), strict=True)), trace


def clicks(graph: Graph, home="0.html") -> list[tuple]:
    shortest_paths = {home: (0, None)} if home in graph else {}
    frontier, depth = set(shortest_paths), 0
    while frontier:
        depth += 1
        next_hops = {
            page: frontier.intersection(graph[page])
            for page in graph.keys() - shortest_paths.keys()
        }
        frontier = {page for page, targets in next_hops.items() if targets}
        shortest_paths |= {page: (depth, min(next_hops[page])) for page in frontier}
    return [(page, *shortest_paths.get(page, (None, None))) for page in graph]


def find_connected_components(graph: Graph) -> list[tuple]:
    components = {page: {page} for page in graph}
    for page, targets in graph.items():
        for target in graph.keys() & targets:
            if components[page] is not components[target]:
                merged = components[page] | components[target]
                components |= dict.fromkeys(merged, merged)
    return [
        (page, min(component), len(component)) for page, component in components.items()
    ]


def parse_alert(payload: bytes) -> tuple[str, str, str] | str:
    """Return the alert's three fields, or the rejection reason if the payload is invalid."""
    try:
        alert = json.loads(payload.decode(), parse_constant=int)
    except UnicodeDecodeError:
        return "not_utf8"
    except ValueError:
        return "not_json"
    if not isinstance(alert, dict):
        return "not_object"

    def get_field(key: str, default: str) -> str:
        value = default if alert.get(key) is None else alert[key]
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if isinstance(value, str) else compact_json

    defaults = {
        "country": "unknown",
        "file_requested": "(none)",
        "remote_addr": "unknown",
    }
    return tuple(get_field(key, default) for key, default in defaults.items())


def decode_file_name(target: str) -> str:
    path, _, query = target.partition("?")
    file_params = [
        value
        for key, value in parse_qsl(query, keep_blank_values=True)
        if key == "file"
    ]
    return "".join(file_params[:1]) or unquote(path).rstrip("/").rpartition("/")[2]


def is_held_out(key: int | str) -> bool:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100 < 20


def octets(address: str) -> str:
    if not re.fullmatch(r"([0-9]{1,9}\.){3}[0-9]{1,9}", address):
        return "0.0.0.0"
    return ".".join(str(int(octet)) for octet in address.split("."))
