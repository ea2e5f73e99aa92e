"""Sequence networks: gradients against small differences, and fits on made-up windows."""

import json

import numpy as np
import pytest

from panelrisk.operators import networks as N

DENSE = [{"type": "flatten"}, {"type": "dense", "units": 1, "activation": "sigmoid"}]
LAYERS = {
    "lstm": [{"type": "lstm", "units": 5, "return_sequences": True}],
    "last state": [{"type": "lstm", "units": 5, "return_sequences": False}, {"type": "gru", "units": 3}],
    "gru": [{"type": "gru", "units": 4, "return_sequences": True}],
    "both ways": [{"type": "bidirectional_lstm", "units": 3, "return_sequences": True}],
    "encoder": [{"type": "transformer_encoder", "num_heads": 2, "intermediate_dim": 6, "normalize_first": True}],
    "decoder": [{"type": "transformer_decoder", "num_heads": 32, "intermediate_dim": 6, "activation": "tanh"}],
    "convolution": [{"type": "conv1d", "filters": 4, "kernel_size": 3, "padding": "same", "causal": True}, {"type": "max_pooling1d", "pool_size": 2}],
    "normalised": [{"type": "batch_normalization"}, {"type": "dense", "units": 4, "activation": "relu"}, {"type": "global_average_pooling1d"}],
}


@pytest.mark.parametrize("name", LAYERS)
def test_gradients_equal_small_differences(name, monkeypatch):
    monkeypatch.setattr(np, "float32", np.float64)
    rng = np.random.default_rng(1)
    x, layers = rng.normal(size=(6, 7, 10)), LAYERS[name] + DENSE
    weights, moving = N.Store(), N.Store()
    N.Pass(weights, moving, start=rng).run(x[:1], layers)
    weights.finish(), moving.finish()
    weights.flat = weights.flat + 0.1 * rng.normal(size=weights.size)
    run = N.Pass(weights, moving, rng)
    out = run.run(x, layers)
    found = run.gradient(out, np.cos(out.value))
    value = lambda: np.sin(N.Pass(weights, moving, rng).run(x, layers).value).sum()
    for k in rng.choice(weights.size, 40):
        kept, ends = weights.flat[k], []
        for shift in (1e-5, -1e-5):
            weights.flat[k] = kept + shift
            ends.append(value())
        weights.flat[k] = kept
        assert found[k] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-4, abs=1e-7)


def windows(n=1200):
    """Made-up windows whose target depends on the order of the days: what the last days add to the first."""
    rng = np.random.default_rng(8)
    x = rng.random((n, 7, 10))
    return x, np.clip(0.5 + 0.5 * (x[:, 5:, 2].mean(axis=1) - x[:, :3, 2].mean(axis=1)) * (x[:, 6, 4] > 0.4), 0, 1)


@pytest.mark.parametrize("optimiser", ["adam", "adamw", "nadam", "rmsprop", "sgd", "adadelta"])
def test_every_optimiser_beats_the_mean(optimiser):
    x, y = windows()
    rate = {"sgd": 0.3, "adadelta": 1.0}.get(optimiser, 0.005)
    settings = {"optimiser": optimiser, "learning_rate": rate, "batch_size": 32, "clipnorm": 1.0, "amsgrad": True, "weight_decay": 0.0001}
    layers = json.dumps([{"type": "gru", "units": 8, "return_sequences": True}, *DENSE])
    network, history = N.fit(x[:900], y[:900], x[900:], y[900:], layers, json.dumps(settings), 8, 3)
    assert history["min_val_loss"] == pytest.approx(np.mean((N.predict(network, x[900:]) - y[900:]) ** 2), rel=1e-6)
    assert history["min_val_loss"] < 0.8 * y[900:].var()


def test_layer_types_and_schedules_change_the_model():
    x, y = windows(600)
    cosine = {"scheduler": "cosine_decay", "scheduler_params": {"min_lr": 0.001, "max_lr": 0.01, "warmup_steps": 30, "decay_steps": 200}}
    curves = set()
    for layers in ("lstm", "gru", "encoder"):
        for schedule in ({"learning_rate": 0.001}, cosine):
            _, history = N.fit(x[:450], y[:450], x[450:], y[450:], json.dumps(LAYERS[layers] + DENSE), json.dumps(schedule), 4, 4)
            curves.add(tuple(history["val_losses"]))
    assert len(curves) == 6
    steps = [N.learning_rate(cosine, k) for k in (0, 15, 30, 130, 230, 999)]
    assert steps == pytest.approx([0.001, 0.0055, 0.01, 0.01 * (0.001 + 0.999 / 2), 0.00001, 0.00001])


def test_bad_settings_are_named():
    x, y = windows(20)
    with pytest.raises(ValueError, match="unknown layer type wavelet"):
        N.fit(x, y, x, y, json.dumps([{"type": "wavelet"}]), "{}", 1, 1)
    with pytest.raises(ValueError, match="one number for each sequence"):
        N.fit(x, y, x, y, json.dumps([{"type": "dense", "units": 1}]), "{}", 1, 1)
