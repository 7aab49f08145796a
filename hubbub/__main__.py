"""Run with ``python -m hubbub``, or pass this file to spark-submit."""

from hubbub.cli import main

if __name__ == "__main__":
    main()
