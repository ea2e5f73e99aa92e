"""Small sequence networks for one bounded sample of windows, fitted with NumPy inside a Spark task.

A network is a list of layer settings, as in the configuration table.  ``Pass`` runs the layers over a
batch and remembers each step, so that gradients follow by going back over the steps.  Sequences keep three
dimensions (row, day, value) throughout; a layer that returns one state gives a sequence of one day.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np


#: Activations, each with its slope at the activated value.
ACTIVATIONS = {
    "sigmoid": (lambda x: 0.5 * (1 + np.tanh(0.5 * x)), lambda y: y * (1 - y)),
    "tanh": (np.tanh, lambda y: 1 - y * y),
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
} | dict.fromkeys((None, "None", "linear"), (lambda x: x, lambda y: 1))


class Network(NamedTuple):
    """``layers`` as JSON; inputs are centred and scaled first; ``moving`` holds the averages that batch normalisation applies."""

    layers: str
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moving: np.ndarray


class Step:
    """A value and how to pass its gradient on."""

    __slots__ = ("value", "grad", "back")

    def __init__(self, value: np.ndarray, back: Callable[[np.ndarray], None] | None = None):
        self.value, self.grad, self.back = value, None, back

    def receive(self, grad: np.ndarray) -> None:
        self.grad = grad if self.grad is None else self.grad + grad


def _fit_shape(grad: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Sum a gradient over the dimensions along which a value was repeated."""
    if grad.shape == shape:
        return grad
    grad = grad.sum(axis=tuple(range(grad.ndim - len(shape))))
    return grad.sum(axis=tuple(k for k, n in enumerate(shape) if n == 1 and grad.shape[k] != 1), keepdims=True)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``.  NumPy handles many products of vectors one by one, so these are multiplied as wholes."""
    if b.ndim == 4 and a.shape[-1] == 1:
        return a * b
    if b.ndim == 4 and b.shape[-1] == 1:
        return (a * b.swapaxes(-1, -2)).sum(axis=-1, keepdims=True)
    if b.ndim == 4 and a.shape[-2] == 1:
        return (a.swapaxes(-1, -2) * b).sum(axis=-2, keepdims=True)
    return a @ b


class Store:
    """Named arrays that lie one after another in one vector; they are laid out on the first use."""

    def __init__(self, flat: np.ndarray | None = None):
        self.flat, self.places, self.size = flat, {}, 0
        self.laid: list[np.ndarray] = []

    def get(self, name: str, start: Callable[[], np.ndarray] | None, shape: tuple[int, ...]) -> np.ndarray:
        if name not in self.places:
            self.places[name] = slice(self.size, self.size + math.prod(shape))
            self.size += math.prod(shape)
            if self.flat is None:
                self.laid.append(start().astype(np.float32).ravel())
                return self.laid[-1].reshape(shape)
        return self.flat[self.places[name]].reshape(shape)

    def finish(self) -> None:
        self.flat = np.concatenate([np.zeros(0, np.float32), *self.laid])


class Pass:
    """One run of the layers over a batch.  Without ``rng`` nothing is dropped and averages are applied as stored."""

    def __init__(self, weights: Store, moving: Store, rng: np.random.Generator | None = None, start: np.random.Generator | None = None):
        self.weights, self.moving, self.rng, self.start = weights, moving, rng, start
        self.steps: list[Step] = []
        self.used: dict[str, Step] = {}

    def step(self, value: np.ndarray, back: Callable[[np.ndarray], None]) -> Step:
        self.steps.append(Step(value, back))
        return self.steps[-1]

    def weight(self, name: str, *shape: int, fill: float | None = None) -> Step:
        """A weight: filled with one value, or random with a spread that suits its size."""
        if name not in self.used:
            limit = math.sqrt(6 / sum(shape[-2:]))
            start = (lambda: self.start.uniform(-limit, limit, shape)) if fill is None else (lambda: np.full(shape, fill))
            self.used[name] = Step(self.weights.get(name, start, shape))
        return self.used[name]

    def add(self, a: Step, b: Step) -> Step:
        def back(g):
            a.receive(_fit_shape(g, a.value.shape))
            b.receive(_fit_shape(g, b.value.shape))

        return self.step(a.value + b.value, back)

    def multiply(self, a: Step, b: Step) -> Step:
        def back(g):
            a.receive(_fit_shape(g * b.value, a.value.shape))
            b.receive(_fit_shape(g * a.value, b.value.shape))

        return self.step(a.value * b.value, back)

    def product(self, a: Step, b: Step) -> Step:
        """Matrix product; ``b`` is one matrix for all rows, or has one for each."""

        def back(g):
            a.receive(_product(g, b.value.swapaxes(-1, -2)))
            if b.value.ndim == 2:
                b.receive(a.value.reshape(-1, a.value.shape[-1]).T @ g.reshape(-1, g.shape[-1]))
            else:
                b.receive(_product(a.value.swapaxes(-1, -2), g))

        return self.step(_product(a.value, b.value), back)

    def part(self, a: Step, *index) -> Step:
        def back(g):
            if a.grad is None:
                a.grad = np.zeros_like(a.value)
            a.grad[index] += g

        return self.step(a.value[index], back)

    def moved(self, a: Step, there: Callable[[np.ndarray], np.ndarray], back: Callable[[np.ndarray], np.ndarray]) -> Step:
        """The same numbers in another arrangement."""
        return self.step(there(a.value), lambda g: a.receive(back(g)))

    def joined(self, parts: Sequence[Step], axis: int) -> Step:
        def back(g):
            for part, own in zip(parts, np.split(g, np.cumsum([p.value.shape[axis] for p in parts])[:-1], axis)):
                part.receive(own)

        return self.step(np.concatenate([p.value for p in parts], axis), back)

    def activate(self, a: Step, name: str | None) -> Step:
        x = a.value
        if name in ACTIVATIONS:
            value, slope = ACTIVATIONS[name]
            y = value(x)
            return self.step(y, lambda g: a.receive(g * slope(y)))
        if name == "softmax":
            y = np.exp(x - x.max(axis=-1, keepdims=True))
            y /= y.sum(axis=-1, keepdims=True)
            return self.step(y, lambda g: a.receive(y * (g - (g * y).sum(axis=-1, keepdims=True))))
        raise ValueError(f"unknown activation {name}")

    def dropped(self, a: Step, rate: float | None) -> Step:
        if self.rng is None or not rate:
            return a
        kept = (self.rng.random(a.value.shape, np.float32) >= rate).astype(np.float32) / np.float32(1 - rate)
        return self.step(a.value * kept, lambda g: a.receive(g * kept))

    def normalised(self, a: Step, name: str, over_rows: bool) -> Step:
        """Mean 0 and variance 1 over the rows of the batch, or over the values of each day; then scaled and shifted by weights."""
        n, axes = a.value.shape[-1], tuple(range(a.value.ndim - 1)) if over_rows else (-1,)
        gain, shift = self.weight(f"{name}.gain", n, fill=1), self.weight(f"{name}.shift", n, fill=0)
        fixed = over_rows and self.rng is None
        if over_rows:
            stored = self.moving.get(f"{name}.moving", lambda: np.repeat([[0.0], [1.0]], n, axis=1), (2, n))
        if fixed:
            mean, variance = stored
        else:
            mean, variance = a.value.mean(axis=axes, keepdims=True), a.value.var(axis=axes, keepdims=True)
            if over_rows:
                stored += 0.05 * (np.stack([mean.ravel(), variance.ravel()]) - stored)
        deviation = np.sqrt(variance + np.float32(1e-3))
        y = (a.value - mean) / deviation

        def back(g):
            inner = g if fixed else g - g.mean(axis=axes, keepdims=True) - y * (g * y).mean(axis=axes, keepdims=True)
            a.receive(inner / deviation)

        return self.add(self.multiply(self.step(y, back), gain), shift)

    def dense(self, a: Step, name: str, units: int, activation: str | None = None) -> Step:
        out = self.product(a, self.weight(f"{name}.kernel", a.value.shape[-1], units))
        return self.activate(self.add(out, self.weight(f"{name}.bias", units, fill=0)), activation)

    def recurrent(self, a: Step, name: str, s: dict, reverse: bool = False) -> Step:
        """An LSTM or a GRU over the days: all states, or the last one.  One step, since it runs for every day."""
        units, lstm = s["units"], s["type"] != "gru"
        gated = (3 if lstm else 2) * units
        act, slope = ACTIVATIONS[s.get("activation", "tanh")]
        sigmoid, gate_slope = ACTIVATIONS["sigmoid"]
        given = self.dense(self.dropped(a, s.get("dropout")), f"{name}.input", gated + units)
        again = self.weight(f"{name}.again", units, gated + units)
        rows, days = a.value.shape[:2]
        state = memory = np.zeros((rows, units), a.value.dtype)
        states, past = np.empty((rows, days, units), a.value.dtype), []
        for day in reversed(range(days)) if reverse else range(days):
            now, before = given.value[:, day], state @ again.value
            gates = sigmoid(now[:, :gated] + before[:, :gated])
            if lstm:
                new = act(now[:, gated:] + before[:, gated:])
                changed = gates[:, :units] * memory + gates[:, units : 2 * units] * new
                shown = act(changed)
                past.append((day, state, gates, new, memory, shown))
                memory, state = changed, gates[:, 2 * units :] * shown
            else:
                ahead = before[:, gated:]
                new = act(now[:, gated:] + gates[:, :units] * ahead)
                past.append((day, state, gates, new, ahead, None))
                state = state + gates[:, units:] * (new - state)
            states[:, day] = state
        whole, last = s.get("return_sequences"), past[-1][0]

        def back(g):
            to_given, to_again = np.empty_like(given.value), np.zeros_like(again.value)
            to_state = to_memory = np.zeros_like(state)
            for day, old, gates, new, held, shown in reversed(past):
                if whole or day == last:
                    to_state = to_state + (g[:, day] if whole else g[:, 0])
                if lstm:
                    to_memory = to_memory + to_state * gates[:, 2 * units :] * slope(shown)
                    to_gates = np.concatenate([to_memory * held, to_memory * new, to_state * shown], axis=1) * gate_slope(gates)
                    to_new = to_memory * gates[:, units : 2 * units] * slope(new)
                    to_memory = to_memory * gates[:, :units]
                    to_before = to_given[:, day] = np.concatenate([to_gates, to_new], axis=1)
                    kept = 0
                else:
                    to_new = to_state * gates[:, units:] * slope(new)
                    to_gates = np.concatenate([to_new * held, to_state * (new - old)], axis=1) * gate_slope(gates)
                    to_given[:, day] = np.concatenate([to_gates, to_new], axis=1)
                    to_before = np.concatenate([to_gates, to_new * gates[:, :units]], axis=1)
                    kept = to_state * (1 - gates[:, units:])
                to_again += old.T @ to_before
                to_state = kept + to_before @ again.value.T
            given.receive(to_given)
            again.receive(to_again)

        return self.step(states if whole else states[:, last : last + 1], back)

    def attention(self, a: Step, name: str, heads: int, causal: bool) -> Step:
        """Each day looks at all days, or with ``causal`` at itself and earlier ones."""
        rows, days, width = a.value.shape
        size = max(1, width // heads)
        apart = lambda v: v.reshape(rows, days, heads, size).swapaxes(1, 2)
        together = lambda v: v.swapaxes(1, 2).reshape(rows, days, heads * size)
        query, key, value = (self.moved(self.dense(a, f"{name}.{part}", heads * size), apart, together) for part in ("query", "key", "value"))
        turned = self.moved(key, lambda v: v.swapaxes(-1, -2), lambda g: g.swapaxes(-1, -2))
        scores = self.multiply(self.product(query, turned), Step(np.float32(1 / math.sqrt(size)).reshape(1)))
        if causal:
            scores = self.add(scores, Step(np.triu(np.full((days, days), -1e9, np.float32), 1)))
        seen = self.product(self.activate(scores, "softmax"), value)
        return self.dense(self.moved(seen, together, apart), f"{name}.out", width)

    def transformer(self, a: Step, name: str, s: dict) -> Step:
        first, width = bool(s.get("normalize_first")), a.value.shape[-1]

        def block(x: Step, part: str, inner: Callable[[Step], Step]) -> Step:
            start = self.normalised(x, f"{name}.{part}", False) if first else x
            out = self.add(x, self.dropped(inner(start), s.get("dropout")))
            return out if first else self.normalised(out, f"{name}.{part}", False)

        a = block(a, "attention", lambda x: self.attention(x, name, s["num_heads"], s["type"] == "transformer_decoder"))
        wide = lambda x: self.dense(x, f"{name}.wide", s["intermediate_dim"], s.get("activation") or "relu")
        return block(a, "feed", lambda x: self.dense(wide(x), f"{name}.narrow", width))

    def convolution(self, a: Step, name: str, s: dict) -> Step:
        reach, days = s["kernel_size"] - 1, a.value.shape[1]
        before = reach if s.get("causal") or s.get("padding") == "causal" else reach // 2 if s.get("padding") == "same" else 0
        after = reach - before if s.get("padding") == "same" and not s.get("causal") else 0
        wide = self.moved(a, lambda v: np.pad(v, ((0, 0), (before, after), (0, 0))), lambda g: g[:, before : before + days])
        length = days + before + after - reach
        if length < 1:
            raise ValueError("the kernel is longer than the sequence")
        return self.dense(self.joined([self.part(wide, slice(None), slice(k, k + length)) for k in range(reach + 1)], 2), name, s["filters"], s.get("activation"))

    def pooled(self, a: Step, size: int) -> Step:
        """The greatest value of each ``size`` days."""
        rows, days, width = a.value.shape
        whole = self.part(a, slice(None), slice(days // size * size))
        apart = whole.value.reshape(rows, -1, size, width)
        top = apart == apart.max(axis=2, keepdims=True)
        return self.step(apart.max(axis=2), lambda g: whole.receive((g[:, :, None] * top / top.sum(axis=2, keepdims=True)).reshape(whole.value.shape)))

    def layer(self, a: Step, name: str, s: dict) -> Step:
        kind = s["type"]
        if kind in ("lstm", "gru"):
            return self.recurrent(a, name, s)
        if kind == "bidirectional_lstm":
            return self.joined([self.recurrent(a, f"{name}.{way}", s, way == "back") for way in ("on", "back")], 2)
        if kind in ("transformer_encoder", "transformer_decoder"):
            return self.transformer(a, name, s)
        if kind == "conv1d":
            return self.convolution(a, name, s)
        if kind == "max_pooling1d":
            return self.pooled(a, s["pool_size"])
        if kind == "dense":
            return self.dense(a, name, s["units"], s.get("activation"))
        if kind == "dropout":
            return self.dropped(a, s["rate"])
        if kind == "batch_normalization":
            return self.normalised(a, name, True)
        if kind == "activation":
            return self.activate(a, s["activation"])
        if kind == "flatten":
            shape = a.value.shape
            return self.moved(a, lambda v: v.reshape(len(v), 1, -1), lambda g: g.reshape(shape))
        if kind == "global_average_pooling1d":
            days = a.value.shape[1]
            return self.moved(a, lambda v: v.mean(axis=1, keepdims=True), lambda g: np.repeat(g / days, days, axis=1))
        raise ValueError(f"unknown layer type {kind}")

    def run(self, x: np.ndarray, layers: Sequence[dict]) -> Step:
        a = Step(x)
        for k, settings in enumerate(layers):
            a = self.layer(a, str(k), settings)
        if a.value.shape[1:] != (1, 1):
            raise ValueError("the last layers must give one number for each sequence")
        return a

    def gradient(self, last: Step, grad: np.ndarray) -> np.ndarray:
        """The gradient of all weights, as one vector."""
        last.grad = grad
        for step in reversed(self.steps):
            if step.grad is not None:
                step.back(step.grad)
        flat = np.zeros_like(self.weights.flat)
        for name, step in self.used.items():
            if step.grad is not None:
                flat[self.weights.places[name]] = step.grad.ravel()
        return flat


def learning_rate(optimiser: dict, updates: int) -> float:
    """Step size after ``updates`` weight updates: constant, or warmed up and then let down along half a cosine."""
    if optimiser.get("scheduler") != "cosine_decay":
        return float(optimiser.get("learning_rate") or 0.001)
    s = optimiser["scheduler_params"]
    if updates < s["warmup_steps"]:
        return s["min_lr"] + (s["max_lr"] - s["min_lr"]) * updates / s["warmup_steps"]
    down = min(1.0, (updates - s["warmup_steps"]) / s["decay_steps"])
    return s["max_lr"] * (s["min_lr"] + (1 - s["min_lr"]) * 0.5 * (1 + math.cos(math.pi * down)))


class Optimiser:
    """Weight updates by SGD, RMSprop, Adadelta, Adam, AdamW or Nadam."""

    def __init__(self, settings: dict, places: dict[str, slice], size: int):
        self.s, self.places, self.updates = settings, places, 0
        self.kind = settings.get("optimiser", "adam")
        if self.kind not in ("sgd", "rmsprop", "adadelta", "adam", "adamw", "nadam"):
            raise ValueError(f"unknown optimiser {self.kind}")
        self.first, self.second, self.most = np.zeros((3, size), np.float32)

    def update(self, weights: np.ndarray, grad: np.ndarray) -> None:
        rate = learning_rate(self.s, self.updates)
        self.updates += 1
        limit = self.s.get("clipnorm")
        if limit not in (None, "None"):
            for place in self.places.values():
                norm = math.sqrt(float(grad[place] @ grad[place]))
                if norm > limit:
                    grad[place] *= limit / norm
        decay = self.s.get("weight_decay")
        if decay not in (None, "None", 0):
            weights -= rate * decay * weights
        if self.kind == "sgd":
            weights -= rate * grad
            return
        keep = {"rmsprop": 0.9, "adadelta": 0.95}.get(self.kind, 0.999)
        self.second += (1 - keep) * (grad * grad - self.second)
        spread = self.second
        if self.kind == "adadelta":
            change = grad * np.sqrt(self.first + 1e-7) / np.sqrt(spread + 1e-7)
            self.first += (1 - keep) * (change * change - self.first)
            weights -= rate * change
            return
        if self.kind == "rmsprop":
            weights -= rate * grad / (np.sqrt(spread) + 1e-7)
            return
        self.first += 0.1 * (grad - self.first)
        if self.s.get("amsgrad") is True:
            spread = np.maximum(self.most, spread, out=self.most)
        ahead = self.first / (1 - 0.9**self.updates)
        if self.kind == "nadam":
            ahead = 0.9 * self.first / (1 - 0.9 ** (self.updates + 1)) + 0.1 * grad / (1 - 0.9**self.updates)
        weights -= rate * ahead / (np.sqrt(spread / (1 - keep**self.updates)) + 1e-7)


def predict(network: Network, x: np.ndarray, rows: int = 256) -> np.ndarray:
    """One number from 0 to 1 for each sequence of ``x`` (row, day, value)."""
    layers, weights, moving = json.loads(network.layers), Store(network.weights), Store(network.moving)
    out = [np.zeros(0, np.float32)]
    for k in range(0, len(x), rows):
        scaled = ((x[k : k + rows] - network.centre) * network.scale).astype(np.float32)
        out.append(Pass(weights, moving).run(scaled, layers).value.ravel())
    return np.clip(np.concatenate(out), 0, 1)


def fit(
    x: np.ndarray, y: np.ndarray, val_x: np.ndarray, val_y: np.ndarray, layers: str, optimiser: str, epochs: int, patience: int, seed: int = 42
) -> tuple[Network, dict]:
    """Fit under squared error and keep the epoch with the least validation loss.

    Stops after ``epochs``, or after ``patience`` epochs without a better one.  The network starts as the mean of the
    targets.  The history lists ``updates``, ``learning_rates``, ``train_losses`` and ``val_losses`` for each epoch.
    """
    rng, listed, settings = np.random.default_rng(seed), json.loads(layers), json.loads(optimiser)
    centre, scale = x.mean(axis=(0, 1)), 1 / (x.std(axis=(0, 1)) + 1e-6)
    scaled, target = ((x - centre) * scale).astype(np.float32), y.astype(np.float32)
    weights, moving = Store(), Store()
    Pass(weights, moving, start=rng).run(scaled[:1], listed)
    weights.finish(), moving.finish()
    last = len(listed) - 1
    if listed[last]["type"] == "dense":
        mean = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
        weights.flat[weights.places[f"{last}.kernel"]] = 0
        weights.flat[weights.places[f"{last}.bias"]] = math.log(mean / (1 - mean)) if listed[last].get("activation") == "sigmoid" else mean
    steps, size = Optimiser(settings, weights.places, weights.size), int(settings.get("batch_size") or 64)
    now = lambda: Network(layers, centre, scale, weights.flat.copy(), moving.flat.copy())
    history: dict = {"updates": [], "learning_rates": [], "train_losses": [], "val_losses": []}
    best, kept, waited = math.inf, now(), 0
    for _ in range(epochs):
        order, total = rng.permutation(len(x)), 0.0
        for k in range(0, len(x), size):
            rows = order[k : k + size]
            run = Pass(weights, moving, rng)
            out = run.run(scaled[rows], listed)
            error = out.value.ravel() - target[rows]
            total += float(error @ error)
            steps.update(weights.flat, run.gradient(out, (2 * error / len(rows)).reshape(out.value.shape)))
        loss = float(np.mean((predict(now(), val_x) - val_y) ** 2))
        for name, value in zip(history, (steps.updates, learning_rate(settings, steps.updates), total / len(x), loss)):
            history[name].append(value)
        if loss < best - 1e-7:
            best, kept, waited = loss, now(), 0
        else:
            waited += 1
            if waited >= patience:
                break
    history |= {"min_val_loss": min(history["val_losses"]), "num_epochs": len(history["val_losses"])}
    history["best_epoch"] = 1 + history["val_losses"].index(history["min_val_loss"])
    return kept, history
