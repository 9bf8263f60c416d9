"""Brute-force reference model fits on in-memory data."""

import numpy as np
import pandas as pd

from laplake.models.features import FEATURES, LABEL


def held_out(df: pd.DataFrame) -> pd.Series:
    """Return a mask of the rows whose session belongs to the test split."""
    return df.session_uid.str[-1].isin(["0", "5"])


def ridge_predictions(
    train: pd.DataFrame, test: pd.DataFrame, penalty: float = 0
) -> np.ndarray:
    """Fit ridge regression on the full, standardised design matrix and predict on `test`."""
    x_train, x_test = (df[list(FEATURES)].to_numpy(float) for df in (train, test))
    non_constant = x_train.min(axis=0) < x_train.max(axis=0)
    x_train = x_train[:, non_constant]
    x_test = x_test[:, non_constant]
    mean = x_train.mean(axis=0)
    std = x_train.std(axis=0)
    penalty_rows = np.sqrt(penalty * len(x_train)) * np.eye(non_constant.sum())
    design = np.vstack([(x_train - mean) / std, penalty_rows])
    target = np.append(train[LABEL] - train[LABEL].mean(), np.zeros(non_constant.sum()))
    return (
        train[LABEL].mean() + (x_test - mean) / std @ np.linalg.lstsq(design, target)[0]
    )
