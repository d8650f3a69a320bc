from kubecast.cli import main

main()
