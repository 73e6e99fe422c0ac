from nimbostar.cli import main

main()
