from nimbostar.llm.cli import main

main()
