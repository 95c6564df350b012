import math

import numpy as np
from pyspark.sql import functions as F

from emolens.operators.classifier import linear_task_count, task_count
from emolens.operators.evaluation import accuracy, macro_f1


def test_task_count_stays_modest():
    assert task_count(0) == 1 and task_count(16_000) == 4
    assert task_count(10**9) == 4001


def test_linear_model_sends_few_gradients():
    assert linear_task_count(16_000) == 4
    assert linear_task_count(2_000_000) == linear_task_count(11_000_000) == 12
