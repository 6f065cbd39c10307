from basketcast.cli import main
from basketcast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
