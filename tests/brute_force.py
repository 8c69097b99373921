"""Dense reference implementations used to validate the distributed models on small datasets."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np

from tests.support import query


def group_rows(rows: Iterable[dict], key: str | Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def column_array(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def archive_matrix(data_dir: str) -> tuple[list[dict], np.ndarray]:
    """Return the archive rows ordered by ``row_id`` and their dense feature matrix from the reference SQL."""
    rows = query(
        data_dir, "SELECT row_id, id, is_training FROM review_archive ORDER BY row_id"
    )
    index_by_row_id = {row["row_id"]: i for i, row in enumerate(rows)}
    matrix = np.zeros(
        (len(rows), len(query(data_dir, "SELECT term FROM archive_vocabulary")) + 7)
    )
    for entry in query(data_dir, "SELECT * FROM archive_features"):
        matrix[index_by_row_id[entry["row_id"]], entry["slot"]] = entry["weight"]
    return rows, matrix


def feature_requests(data_dir: str) -> dict[int, tuple[list[dict], list[dict]]]:
    """Return each request's valid feature lines, split into training and test sets."""
    lines_by_request = group_rows(
        query(data_dir, "SELECT * FROM valid_feature_lines ORDER BY line_id"),
        "request_id",
    )
    return {
        request_id: (
            [row for row in rows if row["is_training"]],
            [row for row in rows if not row["is_training"]],
        )
        for request_id, rows in lines_by_request.items()
    }


def kernel(name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if name == "rbf":
        return np.array(
            [np.exp(-0.1 * ((right - row) ** 2).sum(axis=1)) for row in left]
        )
    if name == "poly":
        return (0.1 * left @ right.T) ** 3
    return np.tanh(0.1 * left @ right.T) if name == "sigmoid" else left @ right.T


def optimal_alphas(gram: np.ndarray, nu: float = 0.1) -> np.ndarray:
    """Solve the one-class SVM dual with SMO, starting from uniform weights and updating the maximal violating pair."""
    alpha = np.full(len(gram), nu)
    gradient = gram @ alpha
    for _ in range(2000 * len(gram)):
        low = np.where(alpha < 1, gradient, np.inf).argmin()
        high = np.where(alpha > 0, gradient, -np.inf).argmax()
        violation = gradient[high] - gradient[low]
        if violation < 1e-7 * abs(gradient[high]) + 1e-14:
            break
        curvature = max(gram[low, low] + gram[high, high] - 2 * gram[low, high], 1e-15)
        step = min(violation / curvature, alpha[high], 1 - alpha[low])
        alpha[low] += step
        alpha[high] -= step
        gradient += step * (gram[low] - gram[high])
    return alpha


def quantile_offset(kernel_sums: np.ndarray, nu_percent: int = 10) -> float:
    return np.sort(kernel_sums)[math.ceil(len(kernel_sums) * nu_percent / 100) - 1]


def band(score: float) -> str:
    if score >= 0:
        return "highly trustable" if score > 0.05 else "trustable"
    return "unreliable" if score > -0.05 else "highly unreliable"
