"""Entry point for `python -m starloom.llm` and spark-submit."""

from starloom.llm.cli import main

if __name__ == "__main__":
    main()
