"""Hyper-parameter search: seeded sequential search and parallel independent trials.

Every trial is an ordinary distributed MLlib fit.  Sequential search starts
with seeded random draws and then samples around the best settings seen so
far, narrowing the range each round; parallel trials run several fits at
once from driver threads, which Spark schedules as concurrent jobs.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

IntRange = tuple[int, int]


def sequential_search(objective: Callable[[dict], float], space: dict, trials: int = 10,
                      seed: int = 42, maximize: bool = False, warmup: int = 4) -> list[dict]:
    """Adaptive search over integer ranges ``(lo, hi)`` and choice lists.

    Returns one dict per trial with its parameters and ``loss`` (the objective
    value).  After ``warmup`` random trials, each new trial perturbs the best
    setting so far within a window that shrinks as trials accumulate.
    """
    rng = random.Random(seed)
    history: list[dict] = []
    seen: set[tuple] = set()

    def draw_random() -> dict:
        out = {}
        for k, v in space.items():
            out[k] = rng.randint(v[0], v[1]) if isinstance(v, tuple) else rng.choice(list(v))
        return out

    def draw_near(best: dict, shrink: float) -> dict:
        out = {}
        for k, v in space.items():
            if isinstance(v, tuple):
                lo, hi = v
                half = max(1, int((hi - lo) * shrink / 2))
                out[k] = min(hi, max(lo, best[k] + rng.randint(-half, half)))
            else:
                out[k] = best[k] if rng.random() < 0.7 else rng.choice(list(v))
        return out

    for t in range(trials):
        params = None
        for _ in range(20):
            if t < warmup or not history:
                cand = draw_random()
            else:
                key = (lambda h: -h["loss"]) if maximize else (lambda h: h["loss"])
                best = min(history, key=key)
                cand = draw_near(best, max(0.1, 1.0 - t / trials))
            sig = tuple(sorted(cand.items()))
            if sig not in seen:
                params = cand
                break
        if params is None:
            params = cand
        seen.add(tuple(sorted(params.items())))
        loss = float(objective(params))
        history.append({**params, "trial": t + 1, "loss": loss})
    return history


def best_trial(history: list[dict], maximize: bool = False) -> dict:
    """Best trial; ties go to the earlier trial."""
    best = None
    for h in history:
        if best is None or (h["loss"] > best["loss"] if maximize else h["loss"] < best["loss"]):
            best = h
    return best


def parallel_trials(fit: Callable[[dict], dict], settings: list[dict],
                    parallelism: int = 2) -> list[dict]:
    """Run independent trials, at most ``parallelism`` at a time; results keep input order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fit, settings))
