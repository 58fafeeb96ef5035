"""The library imports without a Spark session: no Column is built at import time."""

import importlib
import pkgutil
import subprocess
import sys


def test_every_module_imports_without_a_session():
    code = (
        "import importlib, pkgutil, tagpulse\n"
        "from pyspark import SparkContext\n"
        "names = [m.name for m in pkgutil.walk_packages(tagpulse.__path__, 'tagpulse.')]\n"
        "[importlib.import_module(n) for n in names]\n"
        "assert SparkContext._active_spark_context is None\n"
        "print(len(names))\n"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.strip()) >= 30


def test_package_layout():
    import tagpulse

    packages = {m.name for m in pkgutil.iter_modules(tagpulse.__path__) if m.ispkg}
    assert {"functions", "operators", "plans", "sources", "streaming"} <= packages
    assert importlib.import_module("tagpulse.plans.registry").jobs()
